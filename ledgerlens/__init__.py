"""Transaction analytics on Spark: per-user key indicators over trailing
windows, from a stream of JSON transaction messages and their archives.

Python code that runs on executors (the replay sweep and the stateful stream
processor) is shipped by value, so executors need the Spark runtime, pandas
and PyArrow but not this package.
"""

from pyspark import cloudpickle as _cloudpickle

import ledgerlens as _self

_cloudpickle.register_pickle_by_value(_self)
