"""The NumPy arithmetic that runs inside tasks, on one block of rows at a time."""

import sys

from pyspark import cloudpickle

# The kernels travel with each task, so executors need NumPy and PyArrow but no copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
