"""Prepare a text corpus for language model training: filtering, scrubbing, mixing, sharding and packing.

Operators take documents with ``doc_id`` and ``text`` columns; some also need ``lang`` and ``source``. All columns
are nullable, and null text is treated as empty. Operators that add columns overwrite any existing column of the
same name and pass the others through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
