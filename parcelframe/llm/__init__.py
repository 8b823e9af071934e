"""Training-corpus preparation: duplicate removal, quality rules, language, licences,
URL rules, page text, benchmark overlap and tokens.

Functions of this package run inside Spark tasks and ship by value, so executors
need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
