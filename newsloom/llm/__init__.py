"""Prepare collected articles and web pages as training data for language models.

The operators take and return DataFrames. They read only their documented input columns, so extra
columns never cause name collisions, and they treat null text as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
