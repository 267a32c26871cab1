"""Text preprocessing for language model training: filtering, deduplication, encoding and batching.

Spark handles all partitioning and shuffling. Within a task, text is processed in bounded slices
with NumPy and Arrow. That code is pickled by value, so executors need the third-party libraries
but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
