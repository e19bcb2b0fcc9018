"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. All operators treat null text as empty,
process texts without truncation, return an empty result for empty input, and tolerate extra columns regardless of
their names. Each operator documents how it handles null and duplicate ids.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
