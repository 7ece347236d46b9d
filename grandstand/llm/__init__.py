"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and has its own module; ``queries`` applies them to the tables in a data
directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
