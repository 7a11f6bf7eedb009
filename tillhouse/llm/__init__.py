"""Text corpus preparation for LLM training: extraction, filtering, deduplication, mixing and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
