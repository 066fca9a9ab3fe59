"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
stored tables ``documents``, ``embeddings``, ``pages``, ``benchmark`` and
``labels``. Functions that run inside tasks travel with the task, so executors
need the libraries they use but no copy of this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
