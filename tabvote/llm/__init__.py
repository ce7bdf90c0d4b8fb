"""Prepare a text corpus for language model training: cleaning, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
