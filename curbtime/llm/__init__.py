"""Text preprocessing for language-model training: filtering, deduplication and tokenization.

Operators take DataFrames of documents, each with an integer `doc_id` and a `text`. Other columns
are ignored or passed through, regardless of name. `jobs` binds the operators to exported tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
