"""Versions of flights across landings: what was known of each flight, and when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroflow import schemas as S
from aeroflow.operators import cleaning as C
from aeroflow.plans.batch import KEPT_FLIGHTS_SQL, raw_flights

#: A change in any of these makes a new version.
TRACKED = ["uniquecarrier", "tailnum", "arrdelay", "depdelay", "cancelled", "diverted"]


def flight_versions(raw: DataFrame) -> DataFrame:
    """Every version of each flight with the time from and to which it was valid.

    Rows that fail the batch quality filter are no versions.  Of rows that
    landed at the same moment the last one counts; ``valid_to`` is NULL for the
    version that still holds, which has the values of the processed table.
    One exchange on the flight key serves all steps.
    """
    rows = C.typed_flights(raw).transform(C.filter_clean_flights).select(*S.FLIGHT_KEY, *TRACKED, *S.PROVENANCE_COLUMNS)
    flight = Window.partitionBy(*S.FLIGHT_KEY)
    landings = flight.orderBy(*S.PROVENANCE_COLUMNS)
    values = F.struct(*TRACKED)
    last_of_landing = rows.withColumn("_next", F.lead("landed_at").over(landings)).filter(
        F.col("_next").isNull() | (F.col("_next") != F.col("landed_at")))
    by_time = flight.orderBy("landed_at")
    changed = last_of_landing.withColumn("_before", F.lag(values).over(by_time)).filter(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(values))
    return changed.select(
        *S.FLIGHT_KEY, F.row_number().over(by_time).alias("version"), *TRACKED, F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(by_time).alias("valid_to"))


def versions_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The flights as they were known at ``moment``: at most one version of each."""
    at = F.lit(moment)
    return versions.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def flight_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version history of all landed flights."""
    return flight_versions(raw_flights(spark, data_dir))


# ---------------------------------------------------------------- the same history in DuckDB SQL, for tests

_VALUES = f"({', '.join(TRACKED)})"
_FLIGHT = "WINDOW flight AS (PARTITION BY flightdate, flightnum, origin, dest ORDER BY landed_at)"

# The last row of each landing of a flight, where a tracked value differs from the landing before.
FLIGHT_VERSION_HISTORY_SQL = f"""
WITH kept AS ({KEPT_FLIGHTS_SQL}),
landings AS (
  SELECT * FROM kept
  QUALIFY row_number() OVER (PARTITION BY flightdate, flightnum, origin, dest, landed_at
                             ORDER BY landed_file DESC, line_no DESC) = 1
),
compared AS (
  SELECT *, row_number() OVER flight = 1 OR {_VALUES} IS DISTINCT FROM lag({_VALUES}) OVER flight AS changed
  FROM landings {_FLIGHT}
)
SELECT flightdate, flightnum, origin, dest, CAST(row_number() OVER flight AS INTEGER) AS version, {", ".join(TRACKED)},
       landed_at AS valid_from, lead(landed_at) OVER flight AS valid_to
FROM compared WHERE changed {_FLIGHT}
"""
