"""Text and embedding operators for preparing language-model training data."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each task, so that only the machine that
# starts a job needs the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
