"""opsdecide: decision analytics for outpatient appointment data on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators covering the
appointment mart (cleaning, current versions, KPI views), data quality,
table profiling, risk-model evaluation, uplift and contact policies,
demand forecasting, drift monitoring and the scoring of logged chat answers.

Layout:

* ``sources``   -- reading raw extracts, publishing and merging the mart, CSV sinks.
* ``functions`` -- reusable column expressions (parsing, rates, hashing, ranks, text).
* ``operators`` -- the analytical operators, grouped by domain.
* ``plans``     -- runnable jobs of signature ``(spark, data_dir) -> DataFrame``.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Python workers (pandas UDFs,
# applyInPandas callbacks) are shipped by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
