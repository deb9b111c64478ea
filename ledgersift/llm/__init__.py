"""Corpus preparation for language model training: filtering, deduplication, scoring and tokenization.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
