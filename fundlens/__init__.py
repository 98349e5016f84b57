"""Fund-holdings analytics on Spark.

The package reads raw monthly fund disclosure files, resolves the security
names they list to exchange symbols, scores how each fund's positions moved,
and totals the result across funds into consensus reports and
security-by-fund matrices.  Every job takes and returns Spark DataFrames;
only the modules in ``sources`` and the writers in ``plans`` touch paths.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

# Python functions that run inside tasks (the LCS scorer, the overlap and
# optimisation groups) are shipped with the task by value, so executors need
# not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
