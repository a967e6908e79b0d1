"""Text preprocessing for language model training: filtering, deduplication, source mixing and encoding.

Operators read only the columns they name, so extra input columns never cause name collisions. Null text is treated as
empty. A document is identified by both its `doc_id` and its text, so null or duplicate ids never mix up documents.

`doc_id` and `vec_id` must be integers; hash or index other id types first. Unless an operator states otherwise, each
text is processed without chunking, which requires about 20 times its size in Python worker memory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its third-party dependencies but not this package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
