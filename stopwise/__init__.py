"""Stopwise: clean wide travel survey data, then train and evaluate mode classifiers on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.1"

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
