"""Machine learning models: sales regression and latent factor models for readers and books."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
