"""The nightly batch job: from the name of a raw catalog table to the registered processed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflow import schemas as S
from aeroflow.operators import cleaning as C
from aeroflow.plans.batch import write_buckets
from aeroflow.sources import tables


def clean_landed_flights(raw: DataFrame) -> DataFrame:
    """Processed flights of raw rows that know their file, if at all, but not their line.

    Of several rows of a flight, the file that landed last wins.  Only rows
    without a valid date differ: versions of such a flight can lie in several
    months, so there the first file wins, and the flight stays in its partition
    when more files land.
    """
    typed = C.typed_flights(raw).transform(C.filter_clean_flights)
    ties = [F.col(c) for c in S.PROCESSED_COLUMNS if c in typed.columns and c not in S.FLIGHT_KEY]
    order = [c.asc_nulls_last() for c in ties]
    if "landed_at" in raw.columns:
        landed = F.unix_micros("landed_at")
        order = [F.when(F.col("flightdate").isNull(), landed).otherwise(-landed), *order]
    return C.finish_flights(C.dedupe_flights(typed, order_by=order, month_buckets=write_buckets(raw.sparkSession)))


def run_nightly_load(spark: SparkSession, raw_database: str, raw_table: str, out_path: str,
                     database: str = "flights", table: str = "flights_processed",
                     mixed_headers: bool = False) -> DataFrame:
    """Clean all rows behind a raw catalog table, store them by month and register the result.

    The raw table is known by its name alone.  Months that the run has no rows
    for stay as they are.  ``mixed_headers`` allows CSV files of different columns.
    """
    raw = tables.scan_raw_table(spark, raw_database, raw_table, mixed_headers)
    tables.write_partitioned(clean_landed_flights(raw), out_path)
    return tables.register_processed_table(spark, database, table, out_path).select(*S.PROCESSED_COLUMNS)
