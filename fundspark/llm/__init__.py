"""Text preprocessing for language model training: filtering, deduplication, packing and storage.

Operators take a DataFrame with `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated on read;
- empty input produces an empty result with the usual schema;
- extra columns never affect the result. Functions that add columns overwrite any with the same
  name, and functions that filter rows preserve the input schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
