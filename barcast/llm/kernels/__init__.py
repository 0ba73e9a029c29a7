"""Compute kernels that operators apply to a single batch, block or summary of bounded size.

This package imports nothing else from the library and is pickled by value with each task, so executors need only
its third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
