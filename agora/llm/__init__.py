"""Preparing text documents for training language models.

Each module holds one operation on a ``documents`` table (``doc_id``,
``text``, ``lang``, ``source``); ``jobs`` holds one function per named job.
Functions that run in Python workers are sent with the job, so executors need
the listed libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
