"""Data-quality reports over landed raw flight rows.

Each report is one scan with map-side partial aggregation; the airport and carrier
tables are joined after the codes are aggregated, so the join sees one row
per code rather than one per flight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflow import schemas as S
from aeroflow.functions.parsing import lenient_int, trim_upper
from aeroflow.operators import cleaning as C
from aeroflow.operators.joins import small_side
from aeroflow.plans.batch import landing_day, raw_flights
from aeroflow.session import read_table


def _n() -> Column:
    return F.count(F.lit(1))


def _code_counts(raw: DataFrame, roles: list[str]) -> DataFrame:
    """(role, code, rows) for the trimmed, upper-cased codes of ``roles``; NULL and empty skipped."""
    pairs = F.array(*[F.struct(F.lit(r).alias("role"), trim_upper(r).alias("code")) for r in roles])
    return (raw.select(F.explode(pairs).alias("p")).select("p.role", "p.code")
            .filter(F.col("code").isNotNull() & (F.col("code") != F.lit("")))
            .groupBy("role", "code").agg(_n().alias("rows")))


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin and destination codes that the airport table does not know."""
    counts = _code_counts(raw_flights(spark, data_dir), ["origin", "dest"])
    known = small_side(read_table(spark, data_dir, "airports").select("iata"))
    return counts.join(known, counts["code"] == known["iata"], "left_anti")


def unknown_carrier_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier codes that the carrier table does not know."""
    counts = _code_counts(raw_flights(spark, data_dir), ["uniquecarrier"]).drop("role")
    known = small_side(read_table(spark, data_dir, "carriers").select("code").withColumnRenamed("code", "_k"))
    return counts.join(known, counts["code"] == known["_k"], "left_anti")


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, "NA", blank and unreadable counts for each of the 29 raw columns, in one pass."""
    raw = raw_flights(spark, data_dir)
    aggs = [_n().alias("rows")]
    for c in S.RAW_COLUMNS:
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"{c}__nulls"))
        aggs.append(F.count_if(col == F.lit("NA")).alias(f"{c}__na"))
        aggs.append(F.count_if(col.rlike(r"^\s*$")).alias(f"{c}__blank"))
        if c in S.TEXT_COLUMNS:
            aggs.append(F.lit(0).cast("bigint").alias(f"{c}__bad"))
        else:
            aggs.append(F.count_if(col.isNotNull() & lenient_int(col).isNull()).alias(f"{c}__bad"))
    totals = raw.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("rows"),
                              F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__na").alias("na_text"),
                              F.col(f"{c}__blank").alias("blank"),
                              F.col(f"{c}__bad").cast("bigint").alias("not_integer"))
                     for c in S.RAW_COLUMNS])
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def _dates(raw: DataFrame) -> DataFrame:
    y, m, d = lenient_int("year"), lenient_int("month"), lenient_int("dayofmonth")
    date = C.flight_date(y, m, d)
    return raw.select(y.alias("year"), m.alias("month"), d.alias("dayofmonth"), date.alias("flightdate"),
                      F.col("crsdeptime").alias("crsdeptime_text"),
                      C.scheduled_departure(date, lenient_int("crsdeptime")).alias("dep_scheduled_ts"))


def invalid_departure_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw scheduled departure texts that cannot form a timestamp on a valid date."""
    return (_dates(raw_flights(spark, data_dir))
            .filter(F.col("flightdate").isNotNull() & F.col("dep_scheduled_ts").isNull())
            .groupBy(F.col("crsdeptime_text").alias("crsdeptime")).agg(_n().alias("rows")))


def impossible_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and day combinations that do not form a calendar date."""
    return (_dates(raw_flights(spark, data_dir)).filter(F.col("flightdate").isNull())
            .groupBy("year", "month", "dayofmonth").agg(_n().alias("rows")))


def landing_partition_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which year-month partitions each landing day touches, late files included."""
    raw = raw_flights(spark, data_dir)
    return (raw.select(landing_day().alias("landing_date"), lenient_int("year").alias("year"),
                       lenient_int("month").alias("month"))
            .groupBy("landing_date", "year", "month").agg(_n().alias("rows")))


# ---------------------------------------------------------------- the same reports in DuckDB SQL, for tests

def _duck_int(c: str) -> str:
    from aeroflow.plans.batch import _duck_int as lenient

    return lenient(c)


# Raw codes, trimmed and upper-cased, that the airport table does not know.
UNKNOWN_AIRPORT_CODES_SQL = """
SELECT role, code, count(*) AS rows
FROM (SELECT 'origin' AS role, upper(trim(origin, ' ')) AS code FROM flight_records
      UNION ALL SELECT 'dest', upper(trim(dest, ' ')) FROM flight_records)
WHERE code IS NOT NULL AND code <> '' AND code NOT IN (SELECT iata FROM airports)
GROUP BY ALL"""

# Raw carrier codes, trimmed and upper-cased, that the carrier table does not know.
UNKNOWN_CARRIER_CODES_SQL = """
SELECT upper(trim(uniquecarrier, ' ')) AS code, count(*) AS rows FROM flight_records
WHERE upper(trim(uniquecarrier, ' ')) <> '' AND upper(trim(uniquecarrier, ' ')) NOT IN (SELECT code FROM carriers)
GROUP BY ALL"""

# Year, month and day combinations that form no calendar date.
IMPOSSIBLE_FLIGHT_DATES_SQL = f"""
SELECT year, month, dayofmonth, count(*) AS rows
FROM (SELECT {_duck_int('year')} AS year, {_duck_int('month')} AS month, {_duck_int('dayofmonth')} AS dayofmonth
      FROM flight_records)
WHERE (CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND dayofmonth BETWEEN 1 AND 31
            THEN TRY_CAST(printf('%04d-%02d-%02d', year, month, dayofmonth) AS DATE) END) IS NULL
GROUP BY ALL"""

# Year-month partitions touched by each UTC landing day.
LANDING_PARTITION_MAP_SQL = f"""
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date, {_duck_int('year')} AS year,
       {_duck_int('month')} AS month, count(*) AS rows
FROM flight_records GROUP BY ALL"""
