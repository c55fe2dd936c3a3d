"""Tickloom: market-trade streams on Spark, from the raw feed to tables, charts and analytics."""

import sys

from pyspark import cloudpickle

# Pickle the Arrow helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
