"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages or messages,
with the job that applies it to a warehouse folder. Executors need no
installed copy of this package: its functions travel with the tasks.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
