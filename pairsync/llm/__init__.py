"""Operators that prepare a text corpus for training language models.

All operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and handle edge cases consistently:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Reports have one row per input row. ``doc_id`` is only passed through, so it may be null or duplicated.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored regardless of name. Functions that return documents pass them through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
