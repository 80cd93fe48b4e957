"""Household-survey analytics on Spark: ingest, warehouse, reports and place modeling."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
