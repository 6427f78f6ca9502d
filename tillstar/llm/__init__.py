"""Operators that turn web pages and documents into a corpus for training language models.

The rest of the library does not depend on this package. See the package's README.md for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
