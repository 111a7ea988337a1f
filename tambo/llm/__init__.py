"""Operators that prepare text corpora for language-model training, as Spark jobs.

Functions of this package travel to Python workers by value, so executors need
not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
