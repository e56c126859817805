"""Prepare text for training language models: filter, deduplicate, score, format and mix it.

Document operators read the `doc_id` and `text` columns; mixing also reads `source`. Other columns
are never read, regardless of name, and pass through unchanged in operators that return documents.
Null text is treated as empty, and every text is processed in full, without truncation.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
