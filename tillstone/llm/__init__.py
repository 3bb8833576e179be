"""Text corpus preparation for LLM training: archives, deduplication, filtering, mixing and packing.

Each operator takes and returns DataFrames and reads only its documented columns, so extra columns do not affect
it. ``queries`` applies the operators to a folder of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
