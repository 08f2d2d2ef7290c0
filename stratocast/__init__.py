"""Weather-station analytics on Spark.

Station observations are ingested, cleaned, labelled and rolled up per location and
day; a linear temperature model is trained and tuned on the daily table; its
predictions are loaded into a month-partitioned serving table that answers
city-by-month and city-by-day forecast requests.

Sub-packages:

* ``sources``   - table and text-file readers with explicit schemas.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - jobs that read a folder of tables and chain operators.
* ``streaming`` - Structured Streaming versions of the incremental jobs.

Functions that run on executors are shipped by value, so a cluster needs no copy of this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]

__version__ = "0.1.0"
