"""Text corpus preparation for language model training: scoring, cleaning, sharding and packing.

Operators take a DataFrame of documents with a string ``text`` column and, where documented, an
integer ``doc_id``. Unless an operator states otherwise:

* null text is treated as empty, and text is never truncated, regardless of its length;
* each input row produces one output row, so duplicates are preserved and empty input gives empty
  output;
* other columns pass through, but are overwritten if they share a name with an output column.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
