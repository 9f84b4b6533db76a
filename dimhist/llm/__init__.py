"""Text corpus preparation for language model training.

The operators score, fingerprint, deduplicate, mix, tokenize, format and shard documents, and search
embeddings. ``jobs`` applies each of them to a directory of tables. Nothing else in ``dimhist``
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
