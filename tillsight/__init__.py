"""Sales-log analytics on Apache Spark.

The library reads bakery till data (a stored sales table, raw export lines
and a live message feed) and computes daily volumes, item popularity,
basket statistics and exports.  Every operator is a function from
DataFrames to a DataFrame built on Spark's own expressions, so Catalyst
plans, prunes and parallelises the work.
"""

import sys

from pyspark import cloudpickle

# The few Python functions that run on executors (item keys, tuple text,
# user-code examples) travel with the job: they are pickled by value, so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["operators", "sources", "sinks", "functions", "plans", "streaming"]
