"""Text preprocessing for language model training: scoring, deduplication, cleaning and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Other
columns never affect the result, regardless of their names. Several operators scan their input more
than once, so it must be deterministic (for example, a stored table).
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
