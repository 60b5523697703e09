"""Executor-side Python helpers that each process one Arrow batch or one tree's training sample.

They call nothing in the rest of the library and are pickled by value with the task, so executors need
NumPy and PyArrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
