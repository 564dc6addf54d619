"""Operators that turn a text corpus into training data for language models.

``jobs`` applies each operator to a directory of tables. The rest of the library does not import
this package. See ``README.md`` in this directory for details.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
