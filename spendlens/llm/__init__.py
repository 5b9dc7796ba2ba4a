"""Preparation of text corpora for training: language, duplicates, leaks, mixing and sharding.

Every operator takes DataFrames and column names, works on whole texts, and
states in its docstring what it returns for nulls, empty texts and repeated rows.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so these need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
