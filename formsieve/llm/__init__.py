"""Operators that turn raw pages, documents, chats and vectors into training data for language models.

Nothing else in the library depends on this package. :mod:`formsieve.llm.jobs` applies the operators to
stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and executors only need the third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
