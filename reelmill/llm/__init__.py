"""Operators that turn a crawled text corpus into training data for language models.

Nothing else in the library depends on this package. Each operator reads only its declared input
columns, so extra columns have no effect regardless of their names. Null text is treated as empty, rows
with a null id are still processed, and empty input gives empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
