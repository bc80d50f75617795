"""Operators that prepare text corpora for training language models.

Each module implements one DataFrame operator; most also define a job that runs it on a directory of Parquet tables.
A corpus has the columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need numpy, pyarrow and xxhash but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
