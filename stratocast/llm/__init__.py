"""Text operators for preparing language-model training data.

Every operator takes and returns DataFrames; the modules named after a job also hold a
``(spark, data_dir)`` function that applies it to a table folder. Functions that run on
executors are shipped by value, so a cluster needs no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
