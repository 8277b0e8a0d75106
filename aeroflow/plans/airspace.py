"""How many flights are in the air at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroflow.plans.analytics import with_departure_utc
from aeroflow.plans.batch import landed_flights, raw_flights
from aeroflow.session import read_table

DAY = 24 * 60 * 60


def airborne_peaks(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per UTC date with take-offs: their number, the most flights in the air at one moment, and the first such moment.

    A flight adds one at its take-off and takes one away at its landing.  These
    changes are summed per moment first, so what is ordered afterwards grows
    with the time covered and not with the flights.  Running sums hold within
    each day; one row per day then carries over the flights of the days before.
    """
    took_off = F.unix_seconds("dep_scheduled_utc") + (F.col("depdelay").cast("bigint") + F.col("taxiout")) * 60
    flown = (with_departure_utc(flights.filter(~F.coalesce("cancelled", F.lit(False)) & (F.col("airtime") > 0)), airports)
             .select(took_off.alias("off"), (took_off + F.col("airtime").cast("bigint") * 60).alias("on"))
             .filter(F.col("off").isNotNull()))

    def entry(moment, change: int, takeoffs: int = 0):
        return F.struct(moment.alias("moment"), F.lit(change).alias("change"), F.lit(takeoffs).alias("takeoffs"))

    # The start of the day is an entry of its own, since the peak can be of flights that are still in the air then.
    midnight = F.col("off") - F.pmod("off", F.lit(DAY))
    moments = (flown.select(F.inline(F.array(entry(F.col("off"), 1, 1), entry(F.col("on"), -1), entry(midnight, 0))))
               .groupBy("moment").agg(F.sum("change").alias("change"), F.sum("takeoffs").alias("takeoffs"))
               .withColumn("day", F.floor(F.col("moment") / DAY)))
    level = F.sum("change").over(Window.partitionBy("day").orderBy("moment"))
    highest = F.max(F.struct(F.col("level"), (-F.col("moment")).alias("back"))).alias("highest")
    days = (moments.withColumn("level", level).groupBy("day")
            .agg(F.sum("change").alias("change"), F.sum("takeoffs").alias("takeoffs"), highest))
    before = F.sum("change").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    return (days.withColumn("before", F.coalesce(before, F.lit(0))).filter("takeoffs > 0")
            .select(F.date_from_unix_date(F.col("day").cast("int")).alias("utc_date"), "takeoffs",
                    (F.col("before") + F.col("highest.level")).alias("peak"),
                    F.timestamp_seconds(-F.col("highest.back")).alias("peak_at")))


def airborne_peak_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest moment of each day in the air, to plan air traffic control and operations staff."""
    return airborne_peaks(landed_flights(raw_flights(spark, data_dir)), read_table(spark, data_dir, "airports"))
