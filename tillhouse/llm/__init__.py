"""Text preprocessing for language model training: filtering, deduplication, scoring and tokenization at corpus scale.

Documents are rows with `doc_id` and `text` columns. Every operator treats null text as empty, processes text of any
length without truncation, returns an empty result for empty input, and ignores other columns regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
