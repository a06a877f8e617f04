"""Text corpus preparation for language-model training: filter, deduplicate, mix, shard, tokenize.

Operators take DataFrames of documents with `doc_id` and `text`. Unless documented otherwise, null
text is treated as empty, each input row produces one output row even with duplicate rows or IDs,
empty input produces empty output, and output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
