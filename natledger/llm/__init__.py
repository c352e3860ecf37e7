"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Operators take and return DataFrames;
``queries`` applies each of them to a directory of tables.

An operator that adds columns overwrites existing columns of the same name and preserves the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship it with tasks, so executors need only NumPy, pandas and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
