"""Text preprocessing for language model training.

Operators take and return DataFrames. Documents require the columns ``doc_id`` and ``text``. An
operator that returns its input rows preserves their other columns, but overwrites any that share a
name with one of its output columns. ``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
