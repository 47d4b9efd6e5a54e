"""Review, rating and transaction analytics on Apache Spark.

* ``functions``: column expressions.
* ``sources``: readers, writers and stored tables.
* ``operators``: DataFrame transformations.
* ``jobs`` and ``streaming``: batch and streaming jobs that read input paths and write output paths.
* ``plans``: predefined queries over a directory of tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks,
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
