"""Operators that prepare a text corpus for training language models.

*Documents* are rows with an integer ``doc_id`` and a string ``text``. Other columns may have any
name; an operator that adds a column overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the text-processing helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
