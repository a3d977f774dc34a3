"""The five classifiers. Each is a ``Learner`` that fits its preprocessing recipe along with its model."""
