"""PySpark jobs for a research lab's data processing.

``functions`` provides column expressions, ``operators`` transforms DataFrames, ``sources`` reads
and writes shared storage, and ``models`` trains models. ``plans`` and ``streaming`` compose them
into the lab's batch and streaming jobs.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
