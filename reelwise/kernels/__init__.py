"""Dense linear algebra kernels that a task runs on one bounded Arrow batch.

Spark partitions the vectors across tasks; these functions only multiply and solve. They are pickled
by value with the task, so executors need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
