"""Every flight known so far, from the batch table and from the live stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflow import schemas as S
from aeroflow.plans import consumer
from aeroflow.plans.batch import processed_flights, raw_flights

VALUES = ["uniquecarrier", "depdelay", "arrdelay", "cancelled"]


def flight_status(processed: DataFrame, events: DataFrame) -> DataFrame:
    """One row per flight: as the processed table has it, else as its latest event tells.

    ``events`` are typed events with ``arrival_ts``, ``batch_id`` and
    ``item_index``, in which order the latest is found.  Both sides meet in one
    grouping by flight, which also treats missing parts of the key as equal;
    each task keeps only the latest event of a flight before anything is sent.
    """
    values = F.struct("uniquecarrier", F.col("depdelay").cast("double").alias("depdelay"),
                      F.col("arrdelay").cast("double").alias("arrdelay"), F.col("cancelled").cast("boolean").alias("cancelled"))
    stored = processed.select(*S.FLIGHT_KEY, values.alias("stored"))
    told = (events.withColumn("cancelled", F.col("cancelled") > 0)
            .select(*S.FLIGHT_KEY, F.struct("arrival_ts", "batch_id", "item_index", values.alias("told")).alias("event")))
    known = (stored.unionByName(told, allowMissingColumns=True).groupBy(*S.FLIGHT_KEY)
             .agg(F.max("stored").alias("stored"), F.max("event").alias("event")))
    in_batch = F.col("stored").isNotNull()
    return known.select(
        *S.FLIGHT_KEY, F.when(in_batch, "batch").otherwise("stream").alias("source"),
        *[F.when(in_batch, F.col(f"stored.{c}")).otherwise(F.col(f"event.told.{c}")).alias(c) for c in VALUES],
        F.col("event.arrival_ts").alias("last_event_at"), F.col("event.told.arrdelay").alias("event_arrdelay"))


def current_flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status of all landed and streamed flights; a redelivered batch counts once."""
    records = consumer.exactly_once_records(consumer.deliveries(spark, data_dir))
    events = consumer.typed_events_of(records, dedupe=False, keep=("batch_id", "item_index"))
    return flight_status(processed_flights(raw_flights(spark, data_dir)), events)
