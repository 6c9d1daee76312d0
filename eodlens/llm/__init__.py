"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Ship this package's functions with each task by value, so executors need no
# installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
