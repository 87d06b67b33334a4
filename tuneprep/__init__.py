"""PySpark jobs for chat model fine-tuning: data preparation, generation and evaluation."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle helpers by value so they ship with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
