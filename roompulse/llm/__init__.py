"""Prepare a text corpus for language model training: filter, deduplicate, mix, pack, shard.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
