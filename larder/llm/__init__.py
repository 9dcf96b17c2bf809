"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# The functions that run inside tasks travel with the job, so executors need
# Python, numpy and pyarrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
