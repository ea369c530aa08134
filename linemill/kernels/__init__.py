"""NumPy helpers that run inside Spark tasks, on one Arrow batch at a time.

They import nothing from the rest of the library and are pickled by value with the task, so
executors need only NumPy and PyArrow, not an installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
