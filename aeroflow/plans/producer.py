"""Producer jobs: quality gate, event production and a dry-run preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflow.functions.parsing import lenient_int, read_number, truncate_to_int
from aeroflow.operators import alerts as A
from aeroflow.operators import cleaning as C
from aeroflow.operators import events as E
from aeroflow.operators import validation as V
from aeroflow.plans.batch import raw_flights
from aeroflow.session import fresh_dir

EVENT_COLUMNS = ["key", "value", "flightdate", "uniquecarrier", "flightnum", "origin", "dest",
                 "depdelay", "arrdelay", "distance", "cancelled", "diverted"]
PREVIEW_COLUMNS = ["rank", "flightdate", "uniquecarrier", "flightnum", "origin", "dest",
                   "depdelay", "arrdelay", "distance", "cancelled", "diverted"]


def producer_quality_counts(spark: SparkSession, data_dir: str, year: int = 2008, month: int = 1) -> DataFrame:
    """Total, good and bad raw rows of one month under the producer's rules."""
    return E.quality_counts(E.filter_period(raw_flights(spark, data_dir), year, month))


def run_producer(spark: SparkSession, raw: DataFrame, stream_path: str, year: int = 2008,
                 month: int = 1) -> tuple[dict, int]:
    """Report the month's quality counts, then append its events to the stream.

    Returns the counts (computed before anything is sent) and the number of
    records sent.
    """
    counts = E.quality_counts(E.filter_period(raw, year, month)).first().asDict()
    sent = E.publish_events(E.produce_events(raw, year, month), stream_path)
    return counts, sent


def produce_events(spark: SparkSession, data_dir: str, year: int = 2008, month: int = 1) -> DataFrame:
    """Publish one month's events to a fresh stream folder and return the published records."""
    stream = fresh_dir(spark, "flight_events")
    run_producer(spark, raw_flights(spark, data_dir), stream, year, month)
    return spark.read.parquet(stream).select(*EVENT_COLUMNS)


def preview_events(spark: SparkSession, data_dir: str, year: int = 2008, month: int = 1, n: int = 5) -> DataFrame:
    """The first ``n`` events of the month in file order; nothing is sent."""
    good, _ = E.split_by_quality(E.filter_period(raw_flights(spark, data_dir), year, month))
    events = E.build_events(good, keep=E.FILE_ORDER)
    return E.first_events(events, n).select(*PREVIEW_COLUMNS)


def monthly_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer's quality gate for every (year, month) at once."""
    raw = raw_flights(spark, data_dir)
    ok = E.producer_ok()
    return (raw.select(truncate_to_int(read_number("year")).alias("year"),
                       truncate_to_int(read_number("month")).alias("month"), ok.alias("ok"))
            .filter(F.col("year").isNotNull() & F.col("month").isNotNull())
            .groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("total"), F.count_if("ok").alias("good"),
                 F.count_if(~F.col("ok")).alias("bad")))


def judge_events(events: DataFrame) -> DataFrame:
    """Run the consumer's rules over keyed records carrying UTF-8 JSON ``value`` bytes."""
    return (events.transform(V.decode_binary_payloads)
                  .transform(V.judge_payloads)
                  .transform(A.classify_alerts))


def produce_then_monitor(spark: SparkSession, data_dir: str, year: int = 2008, month: int = 1) -> DataFrame:
    """Publish the month's events, consume them and count outcomes and alert types."""
    stream = fresh_dir(spark, "flight_events")
    run_producer(spark, raw_flights(spark, data_dir), stream, year, month)
    judged = judge_events(spark.read.parquet(stream))
    return judged.groupBy("outcome", "alert_type").agg(F.count(F.lit(1)).alias("records"))


def rule_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the batch, producer and consumer rules disagree on the same raw rows.

    Every raw row is judged three ways, all row-local: the batch filter
    (after casts and zero-filling), the producer's gate, and the consumer's
    validation of the event the producer would build from the row.  One row
    per combination with its count; ``agree`` marks rows all three accept or
    all three reject.
    """
    raw = raw_flights(spark, data_dir)
    dist, arr, dep = (lenient_int(c) for c in ("distance", "arrdelay", "depdelay"))
    batch_pass = F.coalesce((dist > 0) & (F.coalesce(arr, F.lit(0)) >= 0) & (F.coalesce(dep, F.lit(0)) >= 0),
                            F.lit(False))
    judged = (raw.withColumn("batch_pass", batch_pass)
              .withColumn("producer_pass", E.producer_ok())
              .transform(lambda d: E.build_events(d, keep=["batch_pass", "producer_pass"]))
              .transform(E.encode_events)
              .transform(judge_events))
    consumer_pass = F.col("outcome") == F.lit("processed")
    return (judged.groupBy("batch_pass", "producer_pass", F.col("outcome").alias("consumer_outcome"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("agree", (F.col("batch_pass") == F.col("producer_pass"))
                        & (F.col("producer_pass") == (F.col("consumer_outcome") == F.lit("processed")))))


# ---------------------------------------------------------------- the same counts in DuckDB SQL, for tests

_NUMBER = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'"


def _duck_number(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_NUMBER}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


_GOOD = (f"coalesce({_duck_number('distance')} > 0 AND {_duck_number('arrdelay')} IS NOT NULL "
         f"AND {_duck_number('depdelay')} IS NOT NULL, false)")

# Producer gate counts for January 2008.
PRODUCER_QUALITY_COUNTS_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE {_GOOD}) AS good, count(*) FILTER (WHERE NOT {_GOOD}) AS bad
FROM flight_records WHERE {_duck_number('year')} = 2008 AND {_duck_number('month')} = 1"""

# Producer gate counts for every year and month.
MONTHLY_QUALITY_GATE_SQL = f"""
SELECT year, month, count(*) AS total, count(*) FILTER (WHERE good) AS good,
       count(*) FILTER (WHERE NOT good) AS bad
FROM (SELECT CAST(trunc({_duck_number('year')}) AS INTEGER) AS year,
             CAST(trunc({_duck_number('month')}) AS INTEGER) AS month, {_GOOD} AS good
      FROM flight_records)
WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY ALL"""
