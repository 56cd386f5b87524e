"""Spark jobs that catalog, profile and mine public cloud infrastructure programs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
