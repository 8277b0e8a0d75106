"""Stream consumer results over delivered event batches.

``monitor_events`` judges every record of every delivery; the other queries
are views of the same judged records.  The functions here take batch
DataFrames of deliveries; :mod:`aeroflow.streaming.monitor` runs the same
operators per micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroflow import schemas as S
from aeroflow.functions import payloads as P
from aeroflow.operators import alerts as A
from aeroflow.operators import validation as V
from aeroflow.operators.partitioning import spread
from aeroflow.session import read_table

RECORD_KEEP = ("batch_id", "delivered_at")


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_batches")


def distinct_deliveries(batches: DataFrame) -> DataFrame:
    """Each batch_id once: a redelivered batch is the same delivery and adds nothing."""
    return batches.dropDuplicates(["batch_id"])


def judged_records(batches: DataFrame, keep: Sequence[str] = RECORD_KEEP) -> DataFrame:
    """Every record of every delivery, decoded, validated, routed and classified."""
    items = V.unnest_records(spread(batches), keep=keep)
    return V.judge_records(items).transform(A.classify_alerts)


def outcomes_of(judged: DataFrame) -> DataFrame:
    return judged.select("batch_id", "item_index", "sequence_number", "partition_key", "outcome", "alert_type")


def monitor_events_of(batches: DataFrame) -> DataFrame:
    return outcomes_of(judged_records(batches))


def delay_alerts_of(batches: DataFrame) -> DataFrame:
    return A.build_alerts(judged_records(batches))


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole bad_dq values as JSON lines, redeliveries included."""
    return V.quarantine_lines(judged_records(deliveries(spark, data_dir)))


def delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for processed records with the received flight fields and a message."""
    return delay_alerts_of(deliveries(spark, data_dir))


def monitor_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts for each delivery row, computed inside the row."""
    return V.batch_counts(deliveries(spark, data_dir))


def audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every processed record's carrier, flight, route, delays and date."""
    return V.audit_events(judged_records(deliveries(spark, data_dir)))


def alert_messages(spark: SparkSession, data_dir: str, topic: bool = True, queue: bool = True) -> DataFrame:
    """Topic and queue messages of every alert."""
    return A.alert_messages(delay_alerts_of(deliveries(spark, data_dir)), topic=topic, queue=queue)


# ---------------------------------------------------------------- each batch_id once

def exactly_once_records(batches: DataFrame) -> DataFrame:
    """Judged records of distinct deliveries (resent records stay: they are new records)."""
    return judged_records(distinct_deliveries(batches))


def event_records_exactly_once_of(batches: DataFrame) -> DataFrame:
    return outcomes_of(exactly_once_records(batches))


def typed_events_of(judged: DataFrame, dedupe: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Processed records as a typed table, one row per sequence number, with the ``keep`` columns of the records."""
    def clean_text(f: str):
        return F.upper(F.regexp_replace(P.variant_text(F.col(f"f_{f}")), r"(?U)^\s+|\s+$", ""))

    def flag(f: str):
        return P.variant_integral(P.field_variant(F.col("payload"), f))

    date_text = P.variant_text(F.col("f_flightdate"))
    typed = (judged.filter(F.col("outcome") == F.lit(S.PROCESSED))
             .select("sequence_number", "partition_key", F.col("arrival_ts"),
                     F.when(date_text.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                            F.try_to_date(date_text, "yyyy-MM-dd")).alias("flightdate"),
                     clean_text("uniquecarrier").alias("uniquecarrier"),
                     P.variant_integral(F.col("f_flightnum")).alias("flightnum"),
                     clean_text("origin").alias("origin"), clean_text("dest").alias("dest"),
                     F.col("n_depdelay").alias("depdelay"), F.col("n_arrdelay").alias("arrdelay"),
                     F.col("n_distance").alias("distance"),
                     flag("cancelled").alias("cancelled"), flag("diverted").alias("diverted"), *keep))
    return typed.dropDuplicates(["sequence_number"]) if dedupe else typed


def bad_event_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each required field of quarantined objects is missing, not numeric or out of range.

    One pass with a global aggregate of 24 counters (map-side partial sums),
    then a fixed unpivot to one row per field.
    """
    judged = judged_records(deliveries(spark, data_dir))
    bad = judged.filter((F.col("outcome") == F.lit(S.BAD_DQ)) & (F.col("kind") == F.lit("OBJECT")))
    aggs = []
    for f in S.REQUIRED_EVENT_FIELDS:
        present = P.is_present(F.col(f"f_{f}"))
        aggs.append(F.count_if(~present).alias(f"{f}__missing"))
        if f in S.MEASURE_FIELDS:
            n = F.col(f"n_{f}")
            if f == "distance":
                out = n <= F.lit(0.0)
            else:
                out = ~n.between(V.DELAY_BOUNDS[0], V.DELAY_BOUNDS[1])
            aggs.append(F.count_if(present & n.isNull()).alias(f"{f}__not_numeric"))
            aggs.append(F.count_if(present & n.isNotNull() & F.coalesce(out, F.lit(True))).alias(f"{f}__out_of_range"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{f}__not_numeric"))
            aggs.append(F.lit(0).cast("bigint").alias(f"{f}__out_of_range"))
    totals = bad.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("field"),
                              F.col(f"{f}__missing").cast("bigint").alias("missing"),
                              F.col(f"{f}__not_numeric").cast("bigint").alias("not_numeric"),
                              F.col(f"{f}__out_of_range").cast("bigint").alias("out_of_range"))
                     for f in S.REQUIRED_EVENT_FIELDS])
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def repeat_alerted_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that raised the same alert more than once, with the records behind them."""
    judged = judged_records(deliveries(spark, data_dir))
    alerts = A.build_alerts(judged, keep=("batch_id", "item_index", "sequence_number"))
    ident = ["flightdate", "uniquecarrier", "flightnum", "origin", "dest", "alert_type"]
    return (alerts.groupBy(*ident)
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_distinct("sequence_number").alias("records"))
            .filter(F.col("alerts") >= 2))


def resent_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload texts sent under two or more sequence numbers (each batch_id once)."""
    items = V.unnest_records(distinct_deliveries(deliveries(spark, data_dir)))
    return (items.filter(F.col("has_kinesis") & F.col("data").isNotNull())
            .groupBy("data")
            .agg(F.count_distinct("sequence_number").alias("copies"),
                 F.min("sequence_number").alias("first_sequence_number"))
            .filter(F.col("copies") >= 2))


def unexpected_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level field names beyond the producer's ten, with how many objects carry them."""
    judged = exactly_once_records(deliveries(spark, data_dir))
    objs = judged.filter(F.col("kind") == F.lit("OBJECT"))
    names = objs.select(F.col("outcome"),
                        F.explode(F.map_keys(F.try_variant_get(F.col("payload"), "$", "map<string,variant>")))
                        .alias("field"))
    return (names.filter(~F.col("field").isin(*S.EVENT_FIELDS))
            .groupBy("field")
            .agg(F.count(F.lit(1)).alias("objects"),
                 F.count_if(F.col("outcome") == F.lit(S.PROCESSED)).alias("processed")))


def alert_summary_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per origin, flight date and type, with the largest delays (each batch_id once)."""
    alerts = A.build_alerts(exactly_once_records(deliveries(spark, data_dir)))
    return (alerts.groupBy("origin", "flightdate", "alert_type")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.max("depdelay").alias("max_depdelay"), F.max("arrdelay").alias("max_arrdelay")))


def delivery_watermarks(batches: DataFrame) -> DataFrame:
    """``batch_id`` and ``watermark`` of distinct deliveries.

    Deliveries are ordered by (delivered_at, batch_id); the watermark of a
    delivery is the greatest arrival time among all earlier deliveries,
    minus one hour.  The running maximum is computed in two levels so no
    task sees every delivery: a window per delivery day, and a running
    maximum over the per-day maxima (one row per calendar day).
    """
    items = V.unnest_records(batches, keep=RECORD_KEEP).filter(F.col("has_kinesis"))
    per_batch = (batches.select("batch_id", "delivered_at")
                 .join(items.groupBy("batch_id").agg(F.max("arrival_ts").alias("max_arrival")), "batch_id", "left")
                 .withColumn("day", F.to_date("delivered_at")))
    in_day = Window.partitionBy("day").orderBy("delivered_at", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
    before_day = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    day_max = (per_batch.groupBy("day").agg(F.max("max_arrival").alias("day_max"))
               .select("day", F.max("day_max").over(before_day).alias("prior_days_max")))
    return (per_batch.withColumn("same_day_max", F.max("max_arrival").over(in_day))
            .join(day_max, "day")
            .select("batch_id", (F.greatest("same_day_max", "prior_days_max")
                                 - F.expr("INTERVAL 1 HOUR")).alias("watermark")))


def stream_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records arriving more than an hour behind the latest arrival of all earlier deliveries."""
    batches = distinct_deliveries(deliveries(spark, data_dir))
    items = V.unnest_records(batches, keep=RECORD_KEEP).filter(F.col("has_kinesis"))
    return (items.join(delivery_watermarks(batches), "batch_id")
            .filter(F.col("arrival_ts") < F.col("watermark"))
            .select("batch_id", "item_index", "sequence_number", F.col("arrival_ts"), "watermark"))


def stream_late_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts behind the watermark, and whether an hourly count of alerts would have dropped them.

    It drops an alert whose hour had already ended at the watermark.
    """
    batches = distinct_deliveries(deliveries(spark, data_dir))
    alerts = judged_records(batches).filter(F.col("alert_type").isNotNull())
    hour = 3_600_000_000
    window_start = F.timestamp_micros(F.floor(F.unix_micros("arrival_ts") / hour) * hour)
    return (alerts.join(delivery_watermarks(batches), "batch_id").filter(F.col("arrival_ts") < F.col("watermark"))
            .select("batch_id", "item_index", "alert_type", "arrival_ts", "watermark", window_start.alias("window_start"),
                    (window_start + F.expr("INTERVAL 1 HOUR") <= F.col("watermark")).alias("dropped")))


def alert_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match stream alerts (each batch_id once) to the processed flight table.

    An alert matches the processed row with the same date text, carrier,
    flight number, origin and destination after the alert's texts are
    trimmed of spaces and upper-cased.  Processed keys are unique, so the
    left join keeps one row per alert; both sides shuffle on the flight key
    (adaptive execution broadcasts the alert side when it is small).
    """
    from aeroflow.plans.batch import processed_flights, raw_flights

    alerts = A.build_alerts(exactly_once_records(deliveries(spark, data_dir)))
    a = alerts.select("batch_id", "item_index", "alert_type",
                      F.upper(F.trim("flightdate")).alias("_d"), F.upper(F.trim("uniquecarrier")).alias("_c"),
                      F.col("flightnum").alias("_n"), F.upper(F.trim("origin")).alias("_o"),
                      F.upper(F.trim("dest")).alias("_t"))
    u = processed_flights(raw_flights(spark, data_dir)).select(
        F.date_format("flightdate", "yyyy-MM-dd").alias("d"), F.col("uniquecarrier").alias("c"),
        F.col("flightnum").alias("n"), F.col("origin").alias("o"), F.col("dest").alias("t"),
        "isdelayed", "arrdelay", F.lit(True).alias("_hit"))
    cond = ((a["_d"] == u["d"]) & (a["_c"] == u["c"]) & (a["_n"] == u["n"])
            & (a["_o"] == u["o"]) & (a["_t"] == u["t"]))
    return (a.join(u, cond, "left")
            .select("batch_id", "item_index", "alert_type",
                    F.coalesce(F.col("_hit"), F.lit(False)).alias("in_batch"),
                    F.col("isdelayed").alias("batch_isdelayed"), F.col("arrdelay").alias("batch_arrdelay")))
