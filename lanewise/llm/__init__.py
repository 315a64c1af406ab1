"""Text preprocessing for language model training: cleaning, deduplication, tokenization and packing.

The operators take DataFrames with ``doc_id`` and ``text`` columns unless documented otherwise. Nothing else in
the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
