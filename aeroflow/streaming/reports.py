"""Running stream reports kept in streaming state.

Each report is a streaming aggregation over the consumer's judged records,
with each delivery batch_id counted once.  Its state lives in the query's
checkpoint, so it survives restarts.  Each micro-batch writes only the rows
that it changed, under its own number, so a replayed one leaves the same table;
:func:`latest_results` reads the newest version of every row.  Late records
still count: the reports keep all windows rather than dropping those behind a
watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aeroflow import schemas as S
from aeroflow.functions import payloads as P
from aeroflow.operators import alerts as A
from aeroflow.session import fresh_dir
from aeroflow.sources.tables import stored_table
from aeroflow.streaming.monitor import landed_stream, once_per_batch_id, publish_alerts, stream_records, write_epoch


def exactly_once_stream(deliveries: DataFrame) -> DataFrame:
    return stream_records(once_per_batch_id(deliveries))


def alert_counts_hourly(records: DataFrame) -> DataFrame:
    """Alerts per UTC hour of arrival and alert type."""
    return (records.filter(F.col("alert_type").isNotNull())
            .groupBy(F.window("arrival_ts", "1 hour").alias("w"), "alert_type")
            .agg(F.count(F.lit(1)).alias("alerts")))


def finish_alert_counts_hourly(df: DataFrame) -> DataFrame:
    return df.select(F.col("w.start").alias("window_start"), "alert_type", "alerts")


def event_rate_by_key(records: DataFrame) -> DataFrame:
    """Records and processed records per partition key in five-minute arrival windows."""
    return (records.filter(F.col("has_kinesis"))
            .groupBy("partition_key", F.window("arrival_ts", "5 minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("outcome") == F.lit(S.PROCESSED)).alias("processed")))


def finish_event_rate_by_key(df: DataFrame) -> DataFrame:
    return df.select("partition_key", F.col("w.start").alias("window_start"), "records", "processed")


IDENTITY = ["flightdate", "uniquecarrier", "flightnum", "origin", "dest", "alert_type"]


def dedup_alerts(records: DataFrame) -> DataFrame:
    """One row per flight and alert type with its earliest alert and the number of copies.

    ``_since`` and ``_until`` are the times of the first and the last micro-batch with such an alert.
    """
    place = ["arrival_ts", "sequence_number", "batch_id", "item_index"]
    alerts = A.build_alerts(records, keep=place).withColumn("_seen", F.current_timestamp())  # one time in a micro-batch
    return (alerts.groupBy(*IDENTITY)
            .agg(F.min(F.struct(*place, *[c for c in S.ALERT_FIELDS if c not in IDENTITY])).alias("_first"),
                 F.count(F.lit(1)).alias("copies"),
                 F.min("_seen").alias("_since"), F.max("_seen").alias("_until")))


def publish_first_alerts(changed: DataFrame, path: str, epoch_id: int) -> None:
    """Publish the alerts of a micro-batch whose flight and type have had none before."""
    new = changed.filter(F.col("_since") == F.col("_until")).select(*IDENTITY, "_first.*")
    publish_alerts(new, path, epoch_id)


def finish_dedup_alerts(df: DataFrame) -> DataFrame:
    return df.select(*IDENTITY, F.col("_first.sequence_number").alias("first_sequence_number"),
                     F.col("_first.arrival_ts").alias("first_arrival_ts"), "copies")


def running_quality(records: DataFrame) -> DataFrame:
    """Processed, quarantined and failed records per partition key."""
    def n(kind: str):
        return F.count_if(F.col("outcome") == F.lit(kind)).alias(kind)

    return records.groupBy("partition_key").agg(n(S.PROCESSED), n(S.BAD_DQ), n(S.FAILED))


def distinct_flights_hourly(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct flights per UTC hour of arrival among processed records."""
    flight = F.to_json(F.struct(*[P.variant_text(F.col(f"f_{f}")).alias(f) for f in
                                  ("flightdate", "uniquecarrier", "flightnum", "origin", "dest")]))
    return (records.filter(F.col("outcome") == F.lit(S.PROCESSED))
            .groupBy(F.window("arrival_ts", "1 hour").alias("w"))
            .agg(F.approx_count_distinct(flight, rsd).alias("flights")))


def finish_distinct_flights_hourly(df: DataFrame) -> DataFrame:
    return df.select(F.col("w.start").alias("window_start"), "flights")


def run_report(records: DataFrame, report: Callable[[DataFrame], DataFrame], out_path: str, checkpoint: str,
               available_now: bool = True, messages_path: str | None = None) -> StreamingQuery:
    """Start a stateful report that writes the rows changed by each micro-batch.

    With ``messages_path``, a report of :func:`dedup_alerts` also publishes the first alert of each flight and type there.
    """
    def write(df: DataFrame, epoch_id: int) -> None:
        changed = df.persist(StorageLevel.MEMORY_AND_DISK)
        write_epoch(changed, out_path, epoch_id)
        if messages_path:
            publish_first_alerts(changed, messages_path, epoch_id)
        changed.unpersist()

    writer = (report(records).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_results(spark: SparkSession, out_path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The current result of a report: of each ``keys`` the row written last.  Empty where none has been written."""
    changes = stored_table(spark, out_path)
    if changes is None:
        return spark.createDataFrame([], schema)
    values = [c for c in schema.names if c not in keys]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_row")).select(*keys, "_row.*")


def report_over_table(spark: SparkSession, data_dir: str, report: Callable[[DataFrame], DataFrame], keys: Sequence[str],
                      name: str, publish: bool = False) -> DataFrame:
    """Run a report as a stream over a folder's event batches and read the final result."""
    work = fresh_dir(spark, name)
    records = exactly_once_stream(landed_stream(spark, data_dir))
    run_report(records, report, f"{work}/result", f"{work}/checkpoint",
               messages_path=f"{work}/messages" if publish else None).awaitTermination()
    return latest_results(spark, f"{work}/result", keys, report(records).schema)


def stream_alert_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return finish_alert_counts_hourly(report_over_table(spark, data_dir, alert_counts_hourly, ["w", "alert_type"], "alert_counts"))


def stream_event_rate_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return finish_event_rate_by_key(report_over_table(spark, data_dir, event_rate_by_key, ["partition_key", "w"], "event_rate"))


def stream_dedup_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts without their repeats; the first of each flight and type is also published."""
    return finish_dedup_alerts(report_over_table(spark, data_dir, dedup_alerts, IDENTITY, "dedup_alerts", publish=True))


def stream_running_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_over_table(spark, data_dir, running_quality, ["partition_key"], "running_quality")


def approx_distinct_flights_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return finish_distinct_flights_hourly(report_over_table(spark, data_dir, distinct_flights_hourly, ["w"], "distinct_flights"))
