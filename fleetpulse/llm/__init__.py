"""Text-corpus preparation on Spark: filters, deduplication, archives, scoring, mixing and packing.

Tasks receive this package's functions by value, so executors need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
