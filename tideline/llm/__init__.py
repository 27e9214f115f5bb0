"""Text preprocessing for LLM training: filtering, deduplication, mixing and packing.

The rest of the library doesn't depend on this package. Its task functions are pickled by value, so
executors need its third-party dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
