"""NumPy routines that run inside Spark tasks to train or score a per-ticker network.

The operators handle everything else, including scaling, splitting and metrics. This package has no other imports from
the library and is pickled by value with each task, so executors only need NumPy and Arrow installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
