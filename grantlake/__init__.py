"""Spark jobs that turn open-data portals into a warehouse of scholarship awards."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers used in tasks by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
