"""Batch and streaming sentiment analytics for movie reviews on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
