"""Operators that turn crawled pages and documents into training data for language models.

Unless documented otherwise, each operator returns one row per input row, even with null or duplicate IDs,
and treats null text as empty. Added columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
