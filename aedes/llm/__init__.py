"""Training-data operators: cleaning, de-duplicating, mixing and encoding text corpora.

Functions that run inside Python workers are shipped by value, so executors
need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
