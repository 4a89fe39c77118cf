"""Text corpus preparation for language model training: archives, filtering, deduplication, mixing and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need dependencies such as numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
