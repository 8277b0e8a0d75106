"""Aircraft rotations: consecutive flights of one tail number.

Flights of a tail are ordered by scheduled departure, then origin,
destination and flight number (NULLs first).  Each tail is one window
partition; a tail flies a few flights a day, so even the busiest aircraft's
partition stays small, and the hash exchange on tailnum spreads tails evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroflow.plans.analytics import flights

ORDER = ["dep_scheduled_ts", "origin", "dest", "flightnum"]


def tail_flights(u: DataFrame) -> DataFrame:
    return u.filter(F.col("tailnum").isNotNull() & F.col("dep_scheduled_ts").isNotNull())


def _by_tail() -> Window:
    return Window.partitionBy("tailnum").orderBy(*[F.col(c).asc_nulls_first() for c in ORDER])


def turnarounds(u: DataFrame) -> DataFrame:
    """Each flight with the previous flight of its aircraft and the gap between them.

    The ordered window runs per (tail, day) rather than per tail, so a tail
    number that holds a large share of all rows (a placeholder such as "0")
    is split into one group per day.  The first flight of each day takes the
    last flight of the tail's latest earlier day, found from a small
    per-(tail, day) table; joining it back reuses the window's partitioning,
    so the flights are not shuffled again.
    """
    order = [F.col(c).asc_nulls_first() for c in ORDER]
    tf = tail_flights(u).select("tailnum", *ORDER, F.to_date("dep_scheduled_ts").alias("_day"))
    w = Window.partitionBy("tailnum", "_day").orderBy(*order)
    within = tf.select("tailnum", "_day", *ORDER,
                       F.lag("dest").over(w).alias("_pd"), F.lag("dep_scheduled_ts").over(w).alias("_pt"),
                       F.row_number().over(w).alias("_rn"))
    last = tf.groupBy("tailnum", "_day").agg(F.max(F.struct(*[F.col(c) for c in ORDER])).alias("_last"))
    carry = last.select("tailnum", "_day",
                        F.lag("_last").over(Window.partitionBy("tailnum").orderBy("_day")).alias("_carry"))
    first = F.col("_rn") == 1
    prev_dest = F.when(first, F.col("_carry.dest")).otherwise(F.col("_pd"))
    prev_ts = F.when(first, F.col("_carry.dep_scheduled_ts")).otherwise(F.col("_pt"))
    return (within.join(carry, ["tailnum", "_day"], "left")
            .select("tailnum", "dep_scheduled_ts", "origin", "dest", "flightnum",
                    prev_dest.alias("prev_dest"), prev_ts.alias("prev_dep_scheduled_ts"))
            .withColumn("gap_minutes",
                        # Local times are subtracted as written, whatever the session time zone.
                        F.expr("CAST(CAST(dep_scheduled_ts - prev_dep_scheduled_ts AS INTERVAL MINUTE) AS BIGINT)"))
            .withColumn("same_airport", F.col("prev_dest") == F.col("origin")))


def tail_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return turnarounds(flights(spark, data_dir))


def delay_streaks_by_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_streaks(flights(spark, data_dir))


def delay_streaks(u: DataFrame) -> DataFrame:
    """Longest run of consecutive late arrivals per aircraft.

    Runs are first found within each (tail, day), so a tail number holding a
    large share of all rows is split into one group per day: runs are
    numbered by the difference of two row numbers, and each day keeps its
    flight count, its leading and trailing late runs and its longest run.
    Runs that cross days are then stitched on that small per-day table: the
    late run carried into a day is the trailing run of the last day that was
    not late throughout, plus every flight of the all-late days since.
    """
    order = [F.col(c).asc_nulls_first() for c in ORDER]
    tf = tail_flights(u).select("tailnum", "isdelayed", *ORDER, F.to_date("dep_scheduled_ts").alias("_day"))
    day = Window.partitionBy("tailnum", "_day")
    runs = (tf.withColumn("_rn", F.row_number().over(day.orderBy(*order)))
            .withColumn("_run", F.col("_rn") - F.row_number().over(
                Window.partitionBy("tailnum", "_day", "isdelayed").orderBy(*order)))
            .withColumn("_n", F.count(F.lit(1)).over(day)))
    per_run = (runs.groupBy("tailnum", "_day", "isdelayed", "_run")
               .agg(F.count(F.lit(1)).alias("_len"), F.min("_rn").alias("_first"), F.max("_rn").alias("_last"),
                    F.max("_n").alias("_n")))
    late = F.col("isdelayed")
    days = (per_run.groupBy("tailnum", "_day")
            .agg(F.max("_n").alias("n"),
                 F.sum(F.when(late, F.col("_len")).otherwise(0)).alias("delayed"),
                 F.max(F.when(late, F.col("_len")).otherwise(0)).alias("best"),
                 F.max(F.when(late & (F.col("_first") == 1), F.col("_len")).otherwise(0)).alias("pre"),
                 F.max(F.when(late & (F.col("_last") == F.col("_n")), F.col("_len")).otherwise(0)).alias("suf")))
    by_day = Window.partitionBy("tailnum").orderBy("_day")
    all_late = F.col("delayed") == F.col("n")
    stitched = (days.withColumn("_block", F.sum(F.when(all_late, 0).otherwise(1)).over(
                    by_day.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("_c", F.when(all_late, F.col("n")).otherwise(F.col("suf")))
                .withColumn("_acc", F.sum("_c").over(
                    Window.partitionBy("tailnum", "_block").orderBy("_day")
                    .rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("_carry", F.coalesce(F.lag("_acc").over(by_day), F.lit(0)))
                .withColumn("_longest", F.greatest(F.col("best"),
                                                   F.when(F.col("pre") > 0, F.col("_carry") + F.col("pre"))
                                                   .otherwise(0))))
    return (stitched.groupBy("tailnum")
            .agg(F.sum("n").cast("bigint").alias("flights"), F.sum("delayed").cast("bigint").alias("delayed"),
                 F.max("_longest").cast("bigint").alias("longest_streak")))


def delay_propagation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return propagation_chains(flights(spark, data_dir))


def propagation_chains(u: DataFrame) -> DataFrame:
    """Chains of consecutive flights of one aircraft linked by late-aircraft delay.

    A flight with late-aircraft delay joins the chain of the flight before
    it; any other flight, and the aircraft's first flight, starts a chain.
    Chain numbers are the running count of chain starts.  The count runs
    within each (tail, day) window, so a hot tail number is split by day,
    and a small per-(tail, day) table supplies the starts of earlier days.
    """
    order = [F.col(c).asc_nulls_first() for c in ORDER]
    tf = tail_flights(u).select("tailnum", *ORDER, "lateaircraftdelay", "arrdelay",
                                F.to_date("dep_scheduled_ts").alias("_day"))
    basic = ~F.coalesce(F.col("lateaircraftdelay") > 0, F.lit(False))
    days = (tf.groupBy("tailnum", "_day")
            .agg(F.count_if(basic).alias("_s0"),
                 F.min_by(basic, F.struct(*[F.col(c) for c in ORDER])).alias("_first_basic")))
    by_day = Window.partitionBy("tailnum").orderBy("_day")
    first_day = F.lag("_day").over(by_day).isNull()
    days = (days.withColumn("_is_first_day", first_day)
            .withColumn("_starts", F.col("_s0") + F.when(F.col("_is_first_day") & ~F.col("_first_basic"), 1)
                        .otherwise(0))
            .withColumn("_prior", F.coalesce(F.sum("_starts").over(
                by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .select("tailnum", "_day", "_is_first_day", "_prior"))
    w = Window.partitionBy("tailnum", "_day").orderBy(*order)
    flagged = (tf.join(days, ["tailnum", "_day"])
               .withColumn("_rn", F.row_number().over(w))
               .withColumn("_start", F.when(basic | ((F.col("_rn") == 1) & F.col("_is_first_day")), 1).otherwise(0)))
    chained = flagged.withColumn(
        "_chain", F.col("_prior") + F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (chained.groupBy("tailnum", "_chain")
            .agg(F.min("dep_scheduled_ts").alias("start_ts"), F.max("dep_scheduled_ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("flights"),
                 F.sum(F.col("lateaircraftdelay").cast("bigint")).alias("late_aircraft_minutes"),
                 F.sum(F.col("arrdelay").cast("bigint")).alias("total_arrdelay"))
            .filter(F.col("flights") >= 2)
            .select("tailnum", "start_ts", "end_ts", "flights", "late_aircraft_minutes", "total_arrdelay"))
