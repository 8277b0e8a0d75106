"""Delay figures at every level of carrier, origin and month, from the stored processed table."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflow.plans.batch import PROCESSED_FLIGHTS_SQL, clean_flights

#: The dimensions and their columns.
DIMENSIONS = {"by_carrier": ["uniquecarrier"], "by_origin": ["origin"], "by_month": ["year", "month"]}


def delay_cube(flights: DataFrame) -> DataFrame:
    """Flights, late ones, delay minutes and distinct aircraft for each of the eight ways to keep dimensions.

    The table is read once and first summed per carrier, origin, month and
    aircraft.  The levels are made of these sums, still per aircraft, so the
    distinct aircraft of a level are a plain count of rows, and no task needs
    the set of them.
    """
    columns = [c for kept in DIMENSIONS.values() for c in kept]
    measures = ["flights", "delayed", "delay_minutes"]
    fine = flights.groupBy(*columns, "tailnum").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if("isdelayed").alias("delayed"),
        F.sum(F.col("totaldelay").cast("bigint")).alias("delay_minutes"))
    levels = [dict(zip(DIMENSIONS, kept)) for kept in product([True, False], repeat=len(DIMENSIONS))]
    level = F.explode(F.array(*[F.struct(*[F.lit(kept).alias(d) for d, kept in one.items()]) for one in levels]))
    spread = fine.select("*", level.alias("level")).select(
        "level.*", *[F.when(F.col(f"level.{d}"), F.col(c)).alias(c) for d, kept in DIMENSIONS.items() for c in kept],
        "tailnum", *measures)
    keys = [*DIMENSIONS, *columns]
    per_aircraft = spread.groupBy(*keys, "tailnum").agg(*[F.sum(m).alias(m) for m in measures])
    return per_aircraft.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures], F.count("tailnum").alias("aircraft"))


def stored_delay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the processed table and compute the dashboard's figures from it."""
    return delay_cube(clean_flights(spark, data_dir))


# The same eight levels in DuckDB, over the processed flights.
STORED_DELAY_CUBE_SQL = f"""
WITH u AS ({PROCESSED_FLIGHTS_SQL})
SELECT grouping(uniquecarrier) = 0 AS by_carrier, grouping(origin) = 0 AS by_origin, grouping(year) = 0 AS by_month,
       uniquecarrier, origin, year, month, count(*) AS flights, count(*) FILTER (WHERE isdelayed) AS delayed,
       CAST(sum(totaldelay) AS BIGINT) AS delay_minutes, count(DISTINCT tailnum) AS aircraft
FROM u GROUP BY CUBE (uniquecarrier, origin, (year, month))
"""
