"""Operators that prepare a text corpus for training language models.

The document operators read the ``doc_id`` and ``text`` columns of a DataFrame. Other columns never cause conflicts,
regardless of their names. :mod:`bestiary.llm.queries` applies the operators to the tables in a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
