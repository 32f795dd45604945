"""Spark jobs that estimate football players' market values from their profiles and historical records."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few NumPy kernels by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
