"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text`` columns, returns one row
per input row, and passes all other columns through. Added columns overwrite existing columns of the same name.
IDs may be null or duplicated, null text is treated as empty, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
