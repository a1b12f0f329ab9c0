"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and tokenization.

Every operator takes and returns DataFrames. Operators that add columns preserve all input columns, overwriting
only those that share a name with an output column. Character-level operations decode invalid UTF-8 bytes
as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
