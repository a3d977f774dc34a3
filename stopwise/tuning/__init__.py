"""Hyperparameter search. Each trial runs a cross-validation on Spark."""
