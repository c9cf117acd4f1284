"""Rating analytics on Spark: prepare rating logs, fit and tune rating models, and serve them."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy kernels by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
