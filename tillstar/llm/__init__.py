"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library imports this package. Its task code is pickled by value with each job, so executors need
PySpark, NumPy, PyArrow, tiktoken, xxhash and zstandard, but not this library or a vocabulary file.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
