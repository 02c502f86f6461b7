"""Prepare text for training language models: filter, deduplicate, score, mix and shard it.

Every operator takes a DataFrame of documents with id and text columns, and handles edge cases as
follows unless its docstring says otherwise:

- Null text is treated as empty. Text is never truncated.
- Rows with null or duplicate ids are processed normally, and each produces its own output row.
- Other columns are never read. If passed through, they are replaced by same-named output columns.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
