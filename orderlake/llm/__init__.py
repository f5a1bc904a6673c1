"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. Its code is pickled by value and shipped with
each task, so executors need only the third-party dependencies and not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
