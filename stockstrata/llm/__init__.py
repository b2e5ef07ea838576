"""Text corpus preparation for LLM training: extract, filter, deduplicate, mix and encode.

All operators follow these conventions:

- Null text is treated as an empty string, and empty input produces an empty result.
- Unused columns pass through regardless of their names, unless the operator defines its own
  output schema. An added column replaces any input column of the same name.
- Results are independent of row order and partitioning.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
