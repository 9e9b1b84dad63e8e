"""Corpus preparation for language model training: filtering, deduplication, mixing, sharding and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and return DataFrames. Unless an operator
documents otherwise:

- Null text is treated as empty, and texts are never truncated.
- Every input row is processed, including duplicates and rows with a null id. Empty input produces empty output.
- Other columns are passed through regardless of name, but an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
