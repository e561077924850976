"""Operators that turn a raw text corpus into training data for language models.

The package builds on the library's runtime helpers; nothing else in the library depends on it. Operators take
and return DataFrames, and :mod:`riskloom.llm.queries` applies each of them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
