"""Each pipeline step run on its own over a data folder's whole tables.

These expose the intermediate tables of the three jobs, step by step, for
inspection: every step function applies the steps before it, so its output is
what the next step receives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflow import schemas as S
from aeroflow.operators import alerts as A
from aeroflow.operators import cleaning as C
from aeroflow.operators import events as E
from aeroflow.operators import validation as V
from aeroflow.plans.batch import raw_flights
from aeroflow.plans.consumer import deliveries
from aeroflow.operators.partitioning import spread

# ---------------------------------------------------------------- batch cleaning


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cast_integers(raw_flights(spark, data_dir))


def flags_to_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer casts on every column but the flags, which become booleans from their raw text."""
    return C.cast_integers(raw_flights(spark, data_dir), [c for c in S.INT_COLUMNS]).transform(C.flags_to_boolean)


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return flags_to_boolean(spark, data_dir).transform(C.normalize_codes)


def fill_missing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_codes(spark, data_dir).transform(C.fill_missing_delays)


def add_flight_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_missing_delays(spark, data_dir).transform(C.add_flight_date)


def add_scheduled_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_flight_date(spark, data_dir).transform(C.add_scheduled_departure)


def filter_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_scheduled_departure(spark, data_dir).transform(C.filter_clean_flights)


def dedupe_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.dedupe_flights(filter_clean_flights(spark, data_dir))


def add_is_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_flights(spark, data_dir).transform(C.add_is_delayed)


def add_total_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_is_delayed(spark, data_dir).transform(C.add_total_delay)


def select_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.select_processed(add_total_delay(spark, data_dir))


# ---------------------------------------------------------------- producer

def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.filter_period(raw_flights(spark, data_dir))


def split_by_quality_good(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.split_by_quality(filter_period(spark, data_dir))[0]


def split_by_quality_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.split_by_quality(filter_period(spark, data_dir))[1]


def build_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.build_events(split_by_quality_good(spark, data_dir), keep=E.FILE_ORDER)


def key_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.key_by_origin(build_events(spark, data_dir))


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.encode_events(key_by_origin(spark, data_dir))


# ---------------------------------------------------------------- consumer

def unnest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.unnest_records(spread(deliveries(spark, data_dir)))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.decode_events(unnest_records(spark, data_dir)).select(
        "batch_id", "item_index", "payload_text", "kind", F.to_json("payload").alias("payload_json"))


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    df = unnest_records(spark, data_dir).transform(V.decode_events).transform(V.extract_fields)
    return V.check_required_fields(df).select("batch_id", "item_index", "kind", "fields_ok")


def check_numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    df = unnest_records(spark, data_dir).transform(V.decode_events).transform(V.extract_fields)
    return V.check_numeric_ranges(df).select("batch_id", "item_index", "kind", "n_depdelay", "n_arrdelay",
                                             "n_distance", "ranges_ok")


def classify_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    judged = V.judge_records(unnest_records(spark, data_dir))
    return A.classify_alerts(judged).select("batch_id", "item_index", "outcome", "alert_type")
