"""Connections between flights at an airport, counted without listing pairs of flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroflow.operators.cleaning import scheduled_departure
from aeroflow.plans.batch import processed_flights, raw_flights

#: Minutes between arrival and departure of a connection.
SHORTEST, LONGEST = 30, 180
DAY = 24 * 60


def minute_of(ts: Column) -> Column:
    """Minutes of a local time since 1970-01-01 00:00."""
    return F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint") * DAY + F.hour(ts) * 60 + F.minute(ts)


def local_time(minute: Column) -> Column:
    """The local time that :func:`minute_of` gives ``minute`` for."""
    day = F.date_from_unix_date(F.floor(minute / DAY).cast("int"))
    return day.cast("timestamp_ntz") + F.make_dt_interval(mins=F.pmod(minute, F.lit(DAY)).cast("int"))


def timetable(u: DataFrame) -> DataFrame:
    """Flights with both airports and a scheduled departure.

    Adds ``departs`` and ``arrives``, the scheduled times in minutes.  The
    arrival is the first moment after the departure that shows the scheduled
    arrival time; it is NULL where that time is not valid.
    """
    clock = minute_of(scheduled_departure(F.lit("1970-01-01").cast("date"), F.col("crsarrtime")))
    departs = minute_of(F.col("dep_scheduled_ts"))
    after = F.pmod(clock - departs, F.lit(DAY))
    return (u.filter(F.col("dep_scheduled_ts").isNotNull() & (F.col("origin") != "") & (F.col("dest") != ""))
            .withColumn("departs", departs)
            .withColumn("arrives", departs + F.when(after == 0, DAY).otherwise(after)))


def took_place() -> Column:
    """True for flights that were neither cancelled nor diverted, as far as is known."""
    return ~F.coalesce("cancelled", F.lit(False)) & ~F.coalesce("diverted", F.lit(False))


def missed_connections_of(u: DataFrame, shortest: int = SHORTEST, longest: int = LONGEST) -> DataFrame:
    """Per airport the scheduled connections, and those that the first flight's delay breaks.

    The departures an arriving flight connects to are those up to the end of
    its window less those before it.  Every arrival therefore adds to and
    subtracts from the number of departures up to a certain minute, and all
    arrivals together give each minute of an airport a weight.  Departures and
    weights are summed per airport and minute before anything is ordered;
    running sums per airport and day, and over the days of an airport, then
    hold the departures up to each minute.
    """
    flights = timetable(u.filter(took_place())).select("origin", "dest", "departs", "arrives", F.col("arrdelay").cast("bigint").alias("delay"))
    early, late = F.col("arrives") + shortest - 1, F.col("arrives") + longest
    # Departures up to here come too early for the delayed flight.
    reached = F.least(late, F.greatest(early, early + F.col("delay")))

    def entry(airport: str, minute: Column, departures: int = 0, connections: int = 0, missed: int = 0) -> Column:
        return F.struct(F.col(airport).alias("airport"), minute.alias("minute"), F.lit(departures).alias("departures"),
                        F.lit(connections).alias("connections"), F.lit(missed).alias("missed"))

    entries = F.array(entry("origin", F.col("departs"), departures=1), entry("dest", late, connections=1),
                      entry("dest", early, connections=-1, missed=-1), entry("dest", reached, missed=1))
    minutes = (flights.select(F.inline(entries)).filter(F.col("minute").isNotNull()).groupBy("airport", "minute")
               .agg(*[F.sum(c).alias(c) for c in ("departures", "connections", "missed")])
               .withColumn("day", F.floor(F.col("minute") / DAY)))
    in_day = Window.partitionBy("airport", "day").orderBy("minute")
    days = Window.partitionBy("airport").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    up_to = minutes.withColumn("today", F.sum("departures").over(in_day))

    def weighed(c: str) -> Column:
        return F.sum(F.col(c) * F.col("today")).alias(c)

    per_day = up_to.groupBy("airport", "day").agg(
        F.sum("departures").alias("departures"), weighed("connections"), weighed("missed"),
        F.sum("connections").alias("connection_weight"), F.sum("missed").alias("missed_weight"))
    before = F.coalesce(F.sum("departures").over(days), F.lit(0))
    return (per_day.withColumn("before", before).groupBy("airport")
            .agg(F.sum(F.col("connections") + F.col("connection_weight") * F.col("before")).alias("connections"),
                 F.sum(F.col("missed") + F.col("missed_weight") * F.col("before")).alias("missed"))
            .filter("connections > 0").withColumn("missed_share", F.col("missed") / F.col("connections")))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where late inbound flights break connections: scheduled and missed ones per airport."""
    return missed_connections_of(processed_flights(raw_flights(spark, data_dir)))
