"""Operators that turn a raw corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators that add columns
overwrite existing columns of the same name and preserve all others. Code that runs inside tasks is
pickled by value, so executors need no installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
