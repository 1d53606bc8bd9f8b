"""Domain-agnostic DataFrame operators that tolerate key skew."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
