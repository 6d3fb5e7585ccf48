"""Text corpus preparation for language-model training: filtering, deduplication, tokenisation and packing.

Unless documented otherwise, operators take a documents DataFrame with an integer `doc_id` and a string `text`.
Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
