"""Prepare a text corpus for training language models.

The operators take a DataFrame of documents with a 64-bit `doc_id` and a `text` column. They share
these conventions:

- Null text is treated as empty, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Operators read only the columns they specify. Other columns may have any name.
- `doc_id` identifies a document. Each operator documents how it handles null or duplicate IDs.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
