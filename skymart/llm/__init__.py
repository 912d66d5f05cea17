"""Operators that prepare text corpora and embeddings for training language models.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
