"""Kernels for operations with no Spark built-in. They run on executors over Arrow batches.

These modules are pickled by value with their tasks, so executors need only NumPy, pandas and Arrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
