"""Operators that prepare a text corpus for training language models.

They take DataFrames of documents with ``doc_id`` and ``text``. Unless documented otherwise, null text
is treated as empty, text is never truncated, every input row produces an output row (including
duplicates and rows with a null ID), other columns are ignored, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
