"""basketrank: basket analytics and cart add-on ranking on Spark.

Plain functions from DataFrames to DataFrames, grouped by area:

* ``sources``    reading tables, live checkouts and the raw event log
* ``functions``  shared column helpers (dedupe, hashing, ranking, percentiles)
* ``operators``  features, basket mining, slates, metrics, monitoring, experiments
* ``streaming``  Structured Streaming jobs over the event log
* ``plans``      end-to-end jobs of the form ``job(spark, root) -> DataFrame``
"""

__version__ = "0.1.0"
