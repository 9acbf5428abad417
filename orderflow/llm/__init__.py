"""Operators that prepare a text corpus for training language models.

All operators take documents with `doc_id` and `text` columns and follow these conventions:

- Null text is treated as empty. Texts are never truncated.
- Every input row is a separate document, even if it is a duplicate or has no ID.
- Empty input produces an empty result with the usual schema.
- Other input columns never affect the result. Any that share a result column's name are replaced.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy and pyarrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
