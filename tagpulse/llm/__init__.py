"""Preparation of text corpora for language-model training.

One module per operator; ``reports`` applies them to stored tables.  Functions
that run in Python workers are shipped by value, so workers need NumPy, pyarrow
and xxhash but not this package on their path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
