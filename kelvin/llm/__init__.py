"""Operators that prepare large text collections for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions with their
own parameters; ``queries`` applies them to the tables of one folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the Python workers by value, so executors
# need no copy of the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
