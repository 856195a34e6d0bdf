"""Small NumPy kernels that operators apply to one bounded block of rows at a time.

They don't import the rest of the library and are pickled by value with each task, so the
library doesn't need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
