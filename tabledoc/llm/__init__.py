"""Operators that prepare a text corpus for training a language model.

Operators take DataFrames with ``doc_id`` and ``text`` (some also ``lang`` or ``source``) and ignore other columns,
regardless of name. ``tabledoc.llm.jobs`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
