"""Batch cleaning of raw flight rows.

The steps run in this order; the order matters because the quality filter
runs after delays are zero-filled and before de-duplication.

1. integer columns are read leniently (:func:`cast_integers`);
2. the two flags become booleans (:func:`flags_to_boolean`);
3. codes are trimmed and upper-cased (:func:`normalize_codes`);
4. missing delays become 0 (:func:`fill_missing_delays`);
5. the calendar date and the scheduled departure are derived;
6. rows with no distance or an early departure or arrival are dropped
   (:func:`filter_clean_flights`);
7. one row is kept per flight key (:func:`dedupe_flights`);
8. the delay flag and total delay are added and the output projected.

The processed table therefore has no early arrivals and counts flights with a
missing delay as on time, so a delay rate computed on it is biased upward.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroflow import schemas as S
from aeroflow.functions.parsing import flag_from_int, lenient_int, trim_upper


def cast_integers(df: DataFrame, cols: Sequence[str] = tuple(S.INT_COLUMNS)) -> DataFrame:
    """Read integer columns leniently: decimal text truncated toward zero, else NULL."""
    return df.withColumns({c: lenient_int(c) for c in cols})


def flags_to_boolean(df: DataFrame, cols: Sequence[str] = tuple(S.FLAG_COLUMNS)) -> DataFrame:
    """Numeric flags become ``integer value > 0``; NULL stays NULL."""
    return df.withColumns({c: flag_from_int(lenient_int(c)) for c in cols})


def normalize_codes(df: DataFrame, cols: Sequence[str] = tuple(S.CODE_COLUMNS)) -> DataFrame:
    """Trim U+0020 spaces and upper-case carrier, airport and cancellation codes.

    The tail number is deliberately left as landed.
    """
    return df.withColumns({c: trim_upper(c) for c in cols})


def fill_missing_delays(df: DataFrame, cols: Sequence[str] = tuple(S.ZERO_FILL_COLUMNS)) -> DataFrame:
    """Missing arrival, departure and cause delays become 0."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in cols})


def flight_date(year: Column, month: Column, day: Column) -> Column:
    """The calendar date year-month-day, NULL when incomplete or impossible."""
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(year.between(1, 9999) & month.between(1, 12) & day.between(1, 31),
                  midnight.cast("date"))


def add_flight_date(df: DataFrame) -> DataFrame:
    """Add ``flightdate`` from year, month and dayofmonth."""
    return df.withColumn("flightdate", flight_date(F.col("year"), F.col("month"), F.col("dayofmonth")))


def scheduled_departure(date: Column, hhmm: Column) -> Column:
    """Wall-clock departure from a date and an HHMM integer.

    The integer is written as text, left-padded with zeros to 4 characters
    (and cut to 4), and read as hour and minute: 5 is 00:05, 12345 is 12:34,
    2400 and 1275 are NULL.
    """
    text = F.lpad(hhmm.cast("string"), 4, "0")
    hour = F.substring(text, 1, 2).try_cast("int")
    minute = F.substring(text, 3, 2).try_cast("int")
    valid = date.isNotNull() & hour.between(0, 23) & minute.between(0, 59)
    return F.when(
        valid,
        date.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour, minute, F.lit(0)),
    )


def add_scheduled_departure(df: DataFrame) -> DataFrame:
    """Add ``dep_scheduled_ts`` (TIMESTAMP_NTZ: local time of the origin airport)."""
    return df.withColumn("dep_scheduled_ts", scheduled_departure(F.col("flightdate"), F.col("crsdeptime")))


def clean_flight_condition() -> Column:
    """The batch quality rule: positive distance, no early arrival or departure."""
    return (F.col("distance") > 0) & (F.col("arrdelay") >= 0) & (F.col("depdelay") >= 0)


def filter_clean_flights(df: DataFrame) -> DataFrame:
    """Keep rows with ``distance > 0 AND arrdelay >= 0 AND depdelay >= 0``."""
    return df.filter(clean_flight_condition())


def latest_landing_first() -> list[Column]:
    """Order that puts the most recent landing of a flight first."""
    return [F.col("landed_at").desc_nulls_last(), F.col("landed_file").desc_nulls_last(),
            F.col("line_no").desc_nulls_last()]


def dedupe_flights(df: DataFrame, keys: Sequence[str] = tuple(S.FLIGHT_KEY),
                   order_by: Sequence[Column] | None = None, month_buckets: int | None = None) -> DataFrame:
    """Keep one row per flight key; NULL key parts compare equal.

    The survivor is the first row in ``order_by`` (by default the latest
    landing, so a correction replaces the first version and reruns are
    repeatable).  This is one hash exchange on the key followed by a sorted
    ``row_number`` that Spark plans as a group limit, so no key group is ever
    held in memory and the fine-grained key spreads hub airports evenly.

    ``month_buckets`` is for jobs that write the result partitioned by year
    and month.  The window is then also partitioned by (year and month of the
    flight date, hash of the key modulo ``month_buckets``), which are
    functions of the key and so change no group, and the exchange hashes on
    those three values only.  A task then receives a few month buckets
    rather than a slice of every month, so it writes files into one or two
    month partitions instead of all of them, with no extra pass over the data.
    """
    order = list(order_by) if order_by is not None else latest_landing_first()
    part: list[Column] = [F.col(k) for k in keys]
    if month_buckets:
        date = F.col("flightdate")
        bucket = [F.year(date).alias("_by"), F.month(date).alias("_bm"),
                  F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(month_buckets)).alias("_bb")]
        df = df.select("*", *bucket).repartition("_by", "_bm", "_bb")
        part = [F.col("_by"), F.col("_bm"), F.col("_bb"), *part]
    w = Window.partitionBy(*part).orderBy(*order)
    return (df.withColumn("_keep", F.row_number().over(w))
              .filter(F.col("_keep") == 1)
              .drop("_keep", "_by", "_bm", "_bb"))


def add_is_delayed(df: DataFrame, threshold: int = 15) -> DataFrame:
    """``isdelayed`` is true when the arrival delay is strictly above ``threshold``."""
    return df.withColumn("isdelayed", F.col("arrdelay") > F.lit(threshold))


def add_total_delay(df: DataFrame) -> DataFrame:
    """``totaldelay = depdelay + arrdelay`` (NULL on INT overflow)."""
    return df.withColumn("totaldelay", F.try_add(F.col("depdelay"), F.col("arrdelay")))


def select_processed(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project the 33 processed columns in order, plus any ``keep`` columns after them."""
    return df.select(*S.PROCESSED_COLUMNS, *keep)


def typed_flights(raw: DataFrame) -> DataFrame:
    """Casting, trimming, zero-filling and derived dates: every step before the filter.

    Provenance columns, when present, pass through untouched.
    """
    return (raw.transform(cast_integers)
               .transform(flags_to_boolean)
               .transform(normalize_codes)
               .transform(fill_missing_delays)
               .transform(add_flight_date)
               .transform(add_scheduled_departure))


def finish_flights(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return (df.transform(add_is_delayed)
              .transform(add_total_delay)
              .transform(lambda d: select_processed(d, keep)))


def latest_flights(typed: DataFrame, keys: Sequence[str] = tuple(S.FLIGHT_KEY),
                   keep: Sequence[str] = (), month_buckets: int | None = None) -> DataFrame:
    """Processed flights from typed and filtered rows: steps 7 and 8 (see :func:`clean_flights`)."""
    if all(c in typed.columns for c in S.PROVENANCE_COLUMNS):
        order = latest_landing_first()
    else:
        order = [F.col(c).asc_nulls_last() for c in S.PROCESSED_COLUMNS
                 if c not in keys and c not in ("isdelayed", "totaldelay")]
    return finish_flights(dedupe_flights(typed, keys, order, month_buckets), keep)


def clean_flights(raw: DataFrame, keys: Sequence[str] = tuple(S.FLIGHT_KEY),
                  keep: Sequence[str] = (), month_buckets: int | None = None) -> DataFrame:
    """The whole batch cleaning: raw text rows to processed flights.

    Raw rows need the 29 flight columns; when the provenance columns
    (``landed_at``, ``landed_file``, ``line_no``) are present the latest
    landing of a flight wins, otherwise an arbitrary but repeatable row
    (ordered by all processed columns) does.  ``month_buckets`` is for jobs
    that write the result partitioned by year and month (see
    :func:`dedupe_flights`).
    """
    return latest_flights(typed_flights(raw).transform(filter_clean_flights), keys, keep, month_buckets)
