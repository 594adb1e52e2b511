"""kelvin: sensor telemetry and text analytics on Spark DataFrames and Structured Streaming.

Operators are plain ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform``; jobs wire them to tables, streams and sinks.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the Python workers by value, so executors
# need no copy of the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "schemas"]
