"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` and a string
``text``. It reads no other columns, so additional columns may have any name. A *word* is a run of
characters other than the space and U+0009 to U+000D.

Python tasks process their partitions in bounded chunks. Memory usage depends on the chunk size and
the longest document, never on the size of the corpus.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
