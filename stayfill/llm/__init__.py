"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this subpackage. Its code is pickled by value, so executors need
the third-party dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
