"""Text corpus preprocessing for language model training.

Each operator is a module of DataFrame transformations. Documents have the columns `doc_id` (an
integer) and `text`. Other columns pass through unchanged, unless the operator adds a column with
the same name, in which case they are overwritten. `queries` runs each operator over a directory
of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need NumPy, pandas and Arrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
