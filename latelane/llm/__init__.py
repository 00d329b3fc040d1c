"""LLM training data preparation: filtering, deduplication, search, tokenisation and layout.

Text operators take a DataFrame with `doc_id` and `text`; vector operators take one with `vec_id` and
`embedding`. Operators that add columns overwrite input columns of the same name and pass the
others through. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
