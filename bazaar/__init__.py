"""Marketplace analytics on Spark.

Batch and streaming jobs over a city marketplace's tables (food orders, table
reservations, short stays, ticketed events, wallets, loyalty points, chat) and
its raw HTTP request log. Every job is a function from DataFrames to a
DataFrame, computed for all vendors, users or requests at once.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run in Python workers (keyed folds, the signature UDF) are
# shipped by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
