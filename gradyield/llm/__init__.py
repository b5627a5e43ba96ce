"""Text corpus preparation for language model training.

Includes filters (toxicity, licences, URLs), deduplication (lines, substrings, documents), benchmark
decontamination, source mixing, chat formatting and exact vector search. Nothing else in the library
depends on this package.

Operators select only the columns they need, so extra input columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
