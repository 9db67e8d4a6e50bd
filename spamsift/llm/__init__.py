"""Operators that clean, score and encode text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
