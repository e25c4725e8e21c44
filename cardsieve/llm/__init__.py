"""Preparing text corpora for training language models: filtering, deduplication, scrubbing, tokenising, packing.

Operators take a DataFrame with `doc_id` and `text`. They all treat null text as empty, replace invalid UTF-8
bytes with U+FFFD, and overwrite any input column that has the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
