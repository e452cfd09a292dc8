"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames:
removal of repeated passages, exact and near copies, language and quality
scores, tokenizer encoding and token counts, source mixing, credential search
and exact vector search.  ``jobs`` applies them to stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so a cluster needs
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
