"""Executor-side functions that process a single batch, bucket or cell.

They are pickled by value with the task, so executors need their dependencies but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
