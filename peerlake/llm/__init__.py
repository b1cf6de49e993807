"""Operators that turn raw documents and web pages into training text for language models.

Nothing else in the library depends on this package. See ``documents`` for the conventions shared by
all of its operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
