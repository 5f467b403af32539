"""Spark jobs that turn mobile ad clicks and callbacks into conversion features and models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with task closures and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
