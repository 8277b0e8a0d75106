"""Batch cleaning jobs over landed raw flight rows.

``clean_flights`` is the main batch job.  ``upsert_flights`` keeps the same
table current by merging landings, and ``incremental_clean_flights`` rebuilds
only the year-month partitions a landing touches.  Both resolve a repeated
flight key to its most recent landing, so reruns and restarts give the same
table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflow import schemas as S
from aeroflow.functions.parsing import lenient_int
from aeroflow.operators import cleaning as C
from aeroflow.operators.joins import small_side
from aeroflow.operators.partitioning import spread
from aeroflow.session import fresh_dir, read_table
from aeroflow.sources import tables


def raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed raw rows: 29 text flight columns plus provenance."""
    return spread(read_table(spark, data_dir, "flight_records"))


def processed_flights(raw: DataFrame) -> DataFrame:
    """Processed flights with the most recent landing of each flight key.

    This is the table the analysis queries read: cleaning as in
    :func:`aeroflow.operators.cleaning.clean_flights`, with a later landing of
    a flight replacing the earlier version.
    """
    return C.clean_flights(raw)


def landed_flights(raw: DataFrame) -> DataFrame:
    """The processed columns of every landed flight, early ones included: no quality filter, latest landing of each key."""
    return C.finish_flights(C.dedupe_flights(C.typed_flights(raw)))


def write_buckets(spark: SparkSession) -> int:
    """Hash buckets per month for tables written partitioned by year and month.

    About four (month, bucket) groups land on each shuffle partition for two
    years of months: enough groups per task to even out the hash placement,
    few enough that a task writes into a handful of month partitions rather
    than all of them.  Adaptive execution merges partitions that turn out small.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, 4 * partitions // 24)


def _unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


# ---------------------------------------------------------------- clean_flights

def run_clean_flights(spark: SparkSession, raw: DataFrame, out_path: str,
                      database: str = "flights", table: str = "flights_processed") -> DataFrame:
    """Clean raw rows, write them partitioned by year and month and register the table.

    Only the year-month partitions present in this run's output are replaced;
    the de-duplication survivor is fixed, so a rerun after a stop writes the
    same files' contents.  Returns the registered table in processed column order.
    """
    tables.write_partitioned(C.clean_flights(raw, month_buckets=write_buckets(spark)), out_path)
    registered = tables.register_processed_table(spark, database, table, out_path)
    return registered.select(*S.PROCESSED_COLUMNS)


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch job over every landed row; returns the written table read back by name."""
    out = fresh_dir(spark, "flights_processed")
    return run_clean_flights(spark, raw_flights(spark, data_dir), out,
                             table=_unique_name("flights_processed"))


def register_processed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table, register it, discover partitions and count rows per partition."""
    out = fresh_dir(spark, "flights_processed")
    tables.write_partitioned(C.clean_flights(raw_flights(spark, data_dir), month_buckets=write_buckets(spark)), out)
    name = _unique_name("flights_processed")
    tables.register_processed_table(spark, "flights", name, out)
    df = tables.register_processed_table(spark, "flights", name, out)  # a rerun changes nothing
    return df.groupBy("year", "month").agg(F.count(F.lit(1)).alias("flights"))


def copy_raw_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw flight columns unchanged to a fresh Parquet folder and read it back."""
    out = fresh_dir(spark, "flights_raw_copy")
    tables.copy_to_parquet(raw_flights(spark, data_dir).select(*S.RAW_COLUMNS), out)
    return spark.read.parquet(out).select(*S.RAW_COLUMNS)


# ---------------------------------------------------------------- upsert

def current_flights(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The flights of an upserted table: of each month the version committed last.  None before the first merge."""
    commits = tables.stored_table(spark, f"{table_path}/commits")
    if commits is None:
        return None
    latest = commits.groupBy("flight_month").agg(F.max("version").alias("version"))  # one row per month
    return spark.read.parquet(f"{table_path}/rows").join(F.broadcast(latest), ["flight_month", "version"], "left_semi")


def merge_landing(spark: SparkSession, landing_raw: DataFrame, table_path: str) -> None:
    """Merge one landing's raw rows into the stored processed table by flight key.

    The stored table keeps the provenance columns, so the winner of a key is
    always the row with the greatest (landed_at, landed_file, line_no) among
    the stored row and the landing's rows; rows failing the quality filter
    never replace a kept row.  The table is partitioned by the month of the
    flight date (0 without one), so all versions of a key share a partition,
    and only months the landing reaches are read and written.

    A merge never touches stored rows: it writes a new version of those months
    and then commits them all with one small file.  A merge that stops before
    that changes nothing and can be run again.  Applying a landing twice leaves
    the flights unchanged.
    """
    new = C.clean_flights(landing_raw, keep=S.PROVENANCE_COLUMNS).withColumn("flight_month", flight_month()).checkpoint()
    if new.isEmpty():
        return
    months = new.select("flight_month").distinct()
    stored, version = current_flights(spark, table_path), 1
    if stored is not None:
        version += spark.read.parquet(f"{table_path}/commits").agg(F.max("version")).first()[0]
        touched = stored.join(small_side(months), "flight_month", "left_semi").select(*new.columns)
        new = C.dedupe_flights(touched.unionByName(new), S.FLIGHT_KEY, C.latest_landing_first(), month_buckets=write_buckets(spark))
    tables.write_partitioned(new.withColumn("version", F.lit(version)), f"{table_path}/rows", by=["flight_month", "version"])
    months.select("flight_month", F.lit(version).alias("version")).coalesce(1).write.mode("append").parquet(f"{table_path}/commits")


def flight_month():
    """Month of the flight date as a number such as 200801, 0 without a date."""
    return F.coalesce(month_number("flightdate"), F.lit(0))


def landing_day(col: str = "landed_at"):
    """UTC calendar date of a landing instant."""
    return utc_date(F.col(col))


def utc_date(ts):
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def month_number(date):
    """Month of a date as a number such as 200801."""
    return F.year(date) * 100 + F.month(date)


def write_landing_log(raw: DataFrame, path: str) -> None:
    """Store raw rows by landing month, in order of landing day, so that a merge reads little more than its own day."""
    log = raw.withColumn("landing_date", landing_day()).withColumn("landing_month", month_number("landing_date"))
    tables.write_partitioned(log.repartitionByRange("landing_date", "line_no").sortWithinPartitions("landing_month", "landing_date"), path,
                             by=["landing_month"])


def run_upsert(spark: SparkSession, log_path: str, table_path: str, one_by_one: int | None = None) -> DataFrame:
    """Merge all landing days of a log that the stored table lacks, in order, and return its flights.

    Each day is one merge.  With ``one_by_one``, only that many of the newest
    days are; the backlog before them is loaded in a single merge, which gives
    the same table, since the most recent landing of a flight wins either way.
    Merged days are recorded after their merge.
    """
    log, ledger = spark.read.parquet(log_path), f"{table_path}/merged_days"
    days, done = log.select("landing_date", "landing_month").distinct(), tables.stored_table(spark, ledger)
    if done is not None:
        days = days.join(done.select("landing_date"), "landing_date", "left_anti")
    days = days.checkpoint()  # one row per landing day
    waiting = [r[0] for r in days.orderBy("landing_date").collect()]
    backlog = max(0, len(waiting) - one_by_one) if one_by_one is not None else 0
    for merged in [waiting[:backlog], *([day] for day in waiting[backlog:])]:
        if merged:
            first, last = F.lit(merged[0]), F.lit(merged[-1])
            landed = (F.col("landing_date").between(first, last)
                      & F.col("landing_month").between(month_number(first), month_number(last)))
            merge_landing(spark, log.filter(landed).join(F.broadcast(days), "landing_date", "left_semi"), table_path)
            days.filter(landed).coalesce(1).write.mode("append").parquet(ledger)
    flights = current_flights(spark, table_path)
    return C.clean_flights(log.limit(0), keep=S.PROVENANCE_COLUMNS) if flights is None else flights


def upsert_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed flights kept current by merging landings; later landings replace earlier ones.

    The backlog is loaded at once and the newest three landing days one by one.
    """
    out = fresh_dir(spark, "flights_upserted")
    write_landing_log(raw_flights(spark, data_dir), f"{out}/log")
    return run_upsert(spark, f"{out}/log", f"{out}/table", one_by_one=3).select(*S.PROCESSED_COLUMNS)


# ---------------------------------------------------------------- incremental rebuild

INCREMENTAL_KEY = [*S.PARTITION_COLUMNS, *S.FLIGHT_KEY]


def rebuild_touched_partitions(spark: SparkSession, typed: DataFrame, landings: DataFrame, first_day, last_day,
                               out_path: str) -> None:
    """Rebuild every partition holding a row landed from ``first_day`` to ``last_day``.

    Each such partition is rebuilt from all ``typed`` rows landed up to
    ``last_day``; de-duplication works within a partition.  ``landings`` has
    the partitions of each landing day, also those of rows that the quality
    filter drops.  The touched partition list is bounded by the number of
    year-month values, so it is broadcast.
    """
    touched = landings.filter(F.col("landing_date").between(F.lit(first_day), F.lit(last_day))).select("year", "month").distinct()
    so_far = typed.filter(F.col("landing_date") <= F.lit(last_day))
    scoped = so_far.join(
        F.broadcast(touched),
        [so_far["year"].eqNullSafe(touched["year"]), so_far["month"].eqNullSafe(touched["month"])],
        "left_semi")
    rebuilt = C.latest_flights(scoped, keys=INCREMENTAL_KEY, month_buckets=write_buckets(spark))
    tables.write_partitioned(rebuilt, out_path)


def run_incremental(spark: SparkSession, raw: DataFrame, out_path: str, ledger_path: str,
                    initial_before: str = "2008-01-01", group: str = "month") -> DataFrame:
    """Bring the incremental table up to date with every landed row.

    The first run covers rows landed before ``initial_before``; later landing
    days run in date order, grouped per run by ``group`` ("day", "month",
    "year" or "all").  A run over several days gives the same table as
    running those days one by one: every partition a day touches is rebuilt
    from all rows landed through the run's last day.
    After each run its landing days are appended to the ledger at
    ``ledger_path``; a restarted job skips days already recorded and redoes an
    unrecorded run, which rebuilds the same partitions from the same rows.

    Reading the text columns costs more than all else, so they are read and
    filtered once, into a table that every run takes its rows from.
    """
    work = fresh_dir(spark, "incremental")
    raw.select(landing_day().alias("landing_date"), lenient_int("year").alias("year"),
               lenient_int("month").alias("month")).distinct().write.parquet(f"{work}/landings")
    landings = spark.read.parquet(f"{work}/landings")  # one row per landing day and month of flights
    days = landings.select("landing_date").distinct()
    done = tables.stored_table(spark, ledger_path)
    if done is not None:
        days = days.join(done, "landing_date", "left_anti")
    first = F.to_date(F.lit(initial_before))
    run_of = {
        "day": F.col("landing_date"),
        "month": F.trunc("landing_date", "month"),
        "year": F.trunc("landing_date", "year"),
        "all": F.lit(None).cast("date"),
    }[group]
    runs = (days.withColumn("run", F.when(F.col("landing_date") < first, F.date_sub(first, 1))
                            .otherwise(run_of))
            .groupBy("run").agg(F.min("landing_date").alias("lo"), F.max("landing_date").alias("hi"))
            .orderBy(F.col("run").asc_nulls_last()))
    # The run list has one row per landing period (a few hundred at most), not per flight.
    waiting = runs.collect()
    if waiting:
        (C.typed_flights(raw.withColumn("landing_date", landing_day())).transform(C.filter_clean_flights)
         .write.parquet(f"{work}/typed"))
        typed = spark.read.parquet(f"{work}/typed")
    for r in waiting:
        rebuild_touched_partitions(spark, typed, landings, r["lo"], r["hi"], out_path)
        (days.filter(F.col("landing_date").between(F.lit(r["lo"]), F.lit(r["hi"])))
         .write.mode("append").parquet(ledger_path))
    return spark.read.parquet(out_path)


def incremental_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incremental table after all landings, built run by run with a ledger of done days."""
    out = fresh_dir(spark, "flights_incremental")
    table = run_incremental(spark, raw_flights(spark, data_dir), f"{out}/table", f"{out}/_ledger", group="year")
    return table.select(*S.PROCESSED_COLUMNS)


# ---------------------------------------------------------------- rejects and duplicates

def flight_rejects_of(raw: DataFrame) -> DataFrame:
    """Rows the quality filter drops, with the failing tests and their landing place."""
    typed = C.typed_flights(raw)
    bad_distance = ~F.coalesce(F.col("distance") > 0, F.lit(False))
    early_arrival = F.coalesce(F.col("arrdelay") < 0, F.lit(False))
    early_departure = F.coalesce(F.col("depdelay") < 0, F.lit(False))
    return (typed.select("landed_file", "line_no", "distance", "arrdelay", "depdelay",
                         bad_distance.alias("bad_distance"), early_arrival.alias("early_arrival"),
                         early_departure.alias("early_departure"))
            .filter(F.col("bad_distance") | F.col("early_arrival") | F.col("early_departure")))


def flight_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_rejects_of(raw_flights(spark, data_dir))


def duplicate_flight_keys_of(raw: DataFrame) -> DataFrame:
    """Flight keys shared by several cleaned rows before de-duplication.

    One exchange on the key; the per-key sets are as small as the number of
    versions of one flight.
    """
    kept = C.typed_flights(raw).transform(C.filter_clean_flights)
    return (kept.groupBy(*S.FLIGHT_KEY)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.size(F.collect_set("uniquecarrier")).cast("bigint").alias("carriers"),
                 F.size(F.collect_set(F.struct("arrdelay", "depdelay"))).cast("bigint").alias("versions"))
            .filter(F.col("rows") >= 2))


def duplicate_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_flight_keys_of(raw_flights(spark, data_dir))


# ---------------------------------------------------------------- the same queries in DuckDB SQL, for tests

def _duck_int(c: str) -> str:
    whole = f"trim(split_part({c}, '.', 1), ' \t\n\r\f\v')"
    return (f"CASE WHEN regexp_matches({c}, '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)\\s*$') THEN "
            f"CASE WHEN {whole} IN ('', '+', '-') THEN 0 ELSE TRY_CAST({whole} AS INTEGER) END END")


def _typed_flights_sql() -> str:
    cols = []
    for c in S.RAW_COLUMNS:
        if c in S.CODE_COLUMNS:
            cols.append(f"upper(trim({c}, ' ')) AS {c}")
        elif c == "tailnum":
            cols.append(c)
        elif c in S.FLAG_COLUMNS:
            cols.append(f"({_duck_int(c)}) > 0 AS {c}")
        elif c in S.ZERO_FILL_COLUMNS:
            cols.append(f"coalesce({_duck_int(c)}, 0) AS {c}")
        else:
            cols.append(f"{_duck_int(c)} AS {c}")
    return ("SELECT " + ", ".join(cols) + ", landed_at, landed_file, line_no FROM flight_records")


# Processed flights in DuckDB: lenient casts, trimmed codes, zero-filled delays,
# date and scheduled departure, quality filter, latest landing per flight key.
PROCESSED_FLIGHTS_SQL = f"""
WITH typed AS ({_typed_flights_sql()}),
dated AS (
  SELECT *, CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND dayofmonth BETWEEN 1 AND 31
                 THEN TRY_CAST(printf('%04d-%02d-%02d', year, month, dayofmonth) AS DATE) END AS flightdate,
         lpad(CAST(crsdeptime AS VARCHAR), 4, '0') AS hhmm
  FROM typed
),
timed AS (
  SELECT *, CASE WHEN flightdate IS NOT NULL
                  AND TRY_CAST(substr(hhmm, 1, 2) AS INTEGER) BETWEEN 0 AND 23
                  AND TRY_CAST(substr(hhmm, 3, 2) AS INTEGER) BETWEEN 0 AND 59
                 THEN CAST(flightdate AS TIMESTAMP)
                      + to_hours(TRY_CAST(substr(hhmm, 1, 2) AS INTEGER))
                      + to_minutes(TRY_CAST(substr(hhmm, 3, 2) AS INTEGER)) END AS dep_scheduled_ts
  FROM dated
  WHERE distance > 0 AND arrdelay >= 0 AND depdelay >= 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY flightdate, flightnum, origin, dest
                               ORDER BY landed_at DESC, landed_file DESC, line_no DESC) AS rn
  FROM timed
)
SELECT {", ".join(c for c in S.PROCESSED_COLUMNS if c not in ("isdelayed", "totaldelay"))},
       arrdelay > 15 AS isdelayed, CAST(depdelay + arrdelay AS INTEGER) AS totaldelay
FROM ranked WHERE rn = 1
"""


# Rows the quality filter drops, with the failing tests.
FLIGHT_REJECTS_SQL = f"""
WITH typed AS ({_typed_flights_sql()})
SELECT landed_file, line_no, distance, arrdelay, depdelay,
       NOT coalesce(distance > 0, false) AS bad_distance, arrdelay < 0 AS early_arrival,
       depdelay < 0 AS early_departure
FROM typed WHERE NOT coalesce(distance > 0 AND arrdelay >= 0 AND depdelay >= 0, false)
"""

# Cleaned rows that pass the quality filter, before de-duplication.
KEPT_FLIGHTS_SQL = f"""
WITH typed AS ({_typed_flights_sql()})
SELECT *, CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND dayofmonth BETWEEN 1 AND 31
               THEN TRY_CAST(printf('%04d-%02d-%02d', year, month, dayofmonth) AS DATE) END AS flightdate
FROM typed WHERE distance > 0 AND arrdelay >= 0 AND depdelay >= 0
"""

# Flight keys held by two or more cleaned rows before de-duplication.
DUPLICATE_FLIGHT_KEYS_SQL = f"""
WITH kept AS ({KEPT_FLIGHTS_SQL})
SELECT flightdate, flightnum, origin, dest, count(*) AS rows, count(DISTINCT uniquecarrier) AS carriers,
       count(DISTINCT (arrdelay, depdelay)) AS versions
FROM kept GROUP BY ALL HAVING count(*) >= 2
"""
