"""Text preprocessing for language model training: extraction, filtering, deduplication, packing and sharding.

Operators take a DataFrame with ``doc_id`` and ``text`` (for web pages: ``page_id``, ``url`` and ``html``). Unless
documented otherwise, they return one row per input row (none for empty input), and added columns overwrite input
columns of the same name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
