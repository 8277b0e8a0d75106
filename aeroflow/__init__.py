"""aeroflow: Spark-native flight operations analytics.

Three jobs and the analysis built on them:

* batch cleaning of landed raw flight rows into a typed, de-duplicated
  Parquet table partitioned by year and month (:mod:`aeroflow.plans.batch`);
* an event producer that turns one month of raw rows into keyed JSON flight
  events (:mod:`aeroflow.plans.producer`);
* a stream consumer that decodes, validates, routes and alerts on delivered
  events (:mod:`aeroflow.plans.consumer`, :mod:`aeroflow.streaming`).

Every operator is a ``DataFrame -> DataFrame`` function over Spark's public
API, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["session", "schemas"]
