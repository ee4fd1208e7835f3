"""Operators that turn a raw text corpus into training data for language models.

Each operator is a module with a DataFrame interface, and ``queries`` applies them to a directory of tables. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
