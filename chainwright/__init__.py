"""Option-chain ingest, enrichment, quality control and analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy routines that run inside tasks by value, so this package does not need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
