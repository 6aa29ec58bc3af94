"""Cleaning, reporting and forecasting for the daily sales of a retail chain, on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few NumPy helpers used inside tasks are serialized with them and the
# package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
