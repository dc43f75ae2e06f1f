"""Seasonality, volatility and co-movement analytics for daily price series, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few functions that run in Python workers ship with their tasks.
# Executors need numpy, pandas and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
