"""Operators that turn a raw text corpus into training data for language models.

Documents have an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, operators pass through
all other columns regardless of name, and added columns overwrite existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
