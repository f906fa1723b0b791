"""tradeloom: broker, tax and banking back-office jobs on Spark DataFrames."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers (the ledger fold, stream state
# functions, user map/reduce functions) are pickled with their code, so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
