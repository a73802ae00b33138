"""Text preprocessing for language model training: filtering, deduplication, tokenisation, packing and archiving.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns. Operators that
add columns preserve all rows and all other columns, and overwrite any existing column of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's functions by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
