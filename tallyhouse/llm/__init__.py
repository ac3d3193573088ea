"""Text preprocessing for LLM training: filtering, deduplication, redaction and tokenization.

Operators take and return DataFrames; ``jobs`` applies them to a source directory. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
