"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry this package's code, so that executors
# need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
