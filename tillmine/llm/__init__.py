"""Prepare text corpora for language-model training.

Every operator reads whole documents, takes column names as arguments and ignores other columns
regardless of their names. Null text is treated as empty, and each row is a separate document,
even if its ID is null or duplicated.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
