"""Citation feed ingest, citation ranking and title analysis on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors need
# NumPy and PyArrow but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
