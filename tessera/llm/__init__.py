"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Ship this package's functions with the tasks that run them, so executors
# need only numpy and pyarrow, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
