"""A PySpark engine for multi-report market files."""

import sys

from pyspark import cloudpickle

# Functions that run on executors are sent with their code, so workers need
# neither this package nor the launching machine's import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
