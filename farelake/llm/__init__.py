"""Prepare text for language model training: extraction, filtering, scanning, deduplication, mixing and token shards.

Nothing else in the library depends on this package. Its operators follow these conventions:

* A document is a row with an integer ``doc_id``. Rows without one cannot be identified in results and are dropped.
* Null text is treated as an empty string, and text is never truncated.
* Operators select their input columns first, so extra columns never collide with internal ones.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
