"""Text preparation for language-model training: filtering, deduplication, mixing and sharding.

Nothing else in ``lanewise`` imports this package. Each operator takes and returns DataFrames, and
``queries`` binds them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
