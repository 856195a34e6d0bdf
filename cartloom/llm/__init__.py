"""Text corpus preprocessing for language model training.

The operators take DataFrames with ``doc_id`` and ``text`` columns and share these conventions:

* Null text is treated as an empty string, and input text is never truncated.
* Empty input produces empty output with the usual schema.
* Operators that add columns pass all others through. An input column with the same name as an
  added column is overwritten; no other names are reserved.
* Offsets are zero-based code point indices, and end offsets are exclusive.
* Randomness is hash-based, so results are deterministic across reruns and task retries.

The package is pickled by value with each task, so it doesn't need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
