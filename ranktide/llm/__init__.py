"""Operators that prepare a text corpus for language model training.

A documents DataFrame has an integer ``doc_id`` and a ``text`` column. Reporting operators read only the columns they
specify and return their own schema; operators that filter or rewrite documents preserve the input columns.
Extra columns, whatever their names, therefore neither affect an operator nor are modified by it.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
