"""Analysis queries over the processed flight table.

All of them read the processed flights with the most recent landing of each
flight key (:func:`aeroflow.plans.batch.processed_flights`).  That table has
no early arrivals and counts missing delays as zero, so delay rates are
biased upward; the queries keep that bias rather than hide it.

Grouped measures are single hash aggregates with map-side partial
aggregation, so the shuffle carries one row per group per task; joins with
the airport and carrier tables broadcast them only after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroflow.operators.joins import small_side
from aeroflow.plans.batch import processed_flights, raw_flights
from aeroflow.session import read_table


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return processed_flights(raw_flights(spark, data_dir))


def _n() -> Column:
    return F.count(F.lit(1))


def delay_rates(u: DataFrame) -> DataFrame:
    """Flights, late arrivals, late share and mean arrival delay per carrier and month."""
    return (u.groupBy("uniquecarrier", "year", "month")
            .agg(_n().alias("flights"), F.count_if("isdelayed").alias("delayed"),
                 F.avg("arrdelay").alias("avg_arrdelay"))
            .select("uniquecarrier", "year", "month", "flights", "delayed",
                    (F.col("delayed") / F.col("flights")).alias("delay_rate"), "avg_arrdelay"))


def delay_rate_by_carrier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_rates(flights(spark, data_dir))


def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: flights, mean delays, worst total delay, cancellations and diversions."""
    return (flights(spark, data_dir).groupBy("origin", "dest")
            .agg(_n().alias("flights"), F.avg("arrdelay").alias("avg_arrdelay"),
                 F.avg("depdelay").alias("avg_depdelay"), F.max("totaldelay").alias("max_totaldelay"),
                 F.count_if("cancelled").alias("cancelled"), F.count_if("diverted").alias("diverted")))


def daily_on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, on-time flights and on-time share per calendar day."""
    return (flights(spark, data_dir).filter(F.col("flightdate").isNotNull())
            .groupBy("flightdate")
            .agg(_n().alias("flights"), F.count_if(~F.col("isdelayed")).alias("on_time"))
            .withColumn("on_time_rate", F.col("on_time") / F.col("flights")))


def departure_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delay by origin and scheduled local hour."""
    return (flights(spark, data_dir).filter(F.col("dep_scheduled_ts").isNotNull())
            .groupBy("origin", F.hour("dep_scheduled_ts").alias("hour"))
            .agg(_n().alias("flights"), F.avg("depdelay").alias("avg_depdelay"),
                 F.count_if("isdelayed").alias("delayed")))


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay minutes by cause per carrier, next to total arrival delay."""
    def total(c: str) -> Column:
        return F.sum(F.col(c).cast("bigint"))

    return (flights(spark, data_dir).groupBy("uniquecarrier")
            .agg(total("carrierdelay").alias("carrier_minutes"), total("weatherdelay").alias("weather_minutes"),
                 total("nasdelay").alias("nas_minutes"), total("securitydelay").alias("security_minutes"),
                 total("lateaircraftdelay").alias("late_aircraft_minutes"),
                 total("arrdelay").alias("arrdelay_minutes")))


def cancellation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights per month and code, next to all flights of that month.

    One aggregate per (year, month, code) carries both counts; the month
    total is a window over those few aggregated rows.
    """
    per_code = (flights(spark, data_dir).groupBy("year", "month", "cancellationcode")
                .agg(F.count_if("cancelled").alias("cancelled"), _n().alias("_rows")))
    month = Window.partitionBy("year", "month")
    return (per_code.withColumn("flights", F.sum("_rows").over(month))
            .filter(F.col("cancelled") > 0)
            .select("year", "month", "cancellationcode", "cancelled", "flights"))


def airport_departure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin: departures, late arrivals, mean taxi-out and destinations served."""
    return (flights(spark, data_dir).groupBy("origin")
            .agg(_n().alias("departures"), F.count_if("isdelayed").alias("delayed"),
                 F.avg("taxiout").alias("avg_taxiout"), F.count_distinct("dest").alias("destinations")))


def top_delayed_routes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` routes with the most arrival delay minutes (a top-n report)."""
    routes = (flights(spark, data_dir).filter(F.col("origin").isNotNull() & F.col("dest").isNotNull())
              .groupBy("origin", "dest")
              .agg(F.sum(F.col("arrdelay").cast("bigint")).alias("arr_minutes"), _n().alias("flights")))
    order = [F.col("arr_minutes").desc(), F.col("origin").asc(), F.col("dest").asc()]
    top = routes.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "origin", "dest", "arr_minutes", "flights")


def worst_flights_per_day(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Flights ranked up to ``n`` by total delay on each day, ties sharing a rank.

    Spark plans the rank filter as a group limit on both sides of the
    exchange, so each task ships only its top rows per day.
    """
    w = Window.partitionBy("flightdate").orderBy(F.col("totaldelay").desc())
    return (flights(spark, data_dir).filter(F.col("flightdate").isNotNull())
            .withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= n)
            .select("flightdate", "rank", "flightnum", "origin", "dest", "uniquecarrier", "totaldelay"))


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, late share and mean total delay per carrier, with the carrier's name."""
    per = (flights(spark, data_dir).groupBy("uniquecarrier")
           .agg(_n().alias("flights"), F.count_if("isdelayed").alias("_delayed"),
                F.avg("totaldelay").alias("avg_totaldelay")))
    names = small_side(read_table(spark, data_dir, "carriers").select("code", "description"))
    return (per.join(names, per["uniquecarrier"] == names["code"], "left")
            .select("uniquecarrier", "description", "flights",
                    (F.col("_delayed") / F.col("flights")).alias("delay_rate"), "avg_totaldelay"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate arrival-delay percentiles per carrier (rank error at most n/accuracy)."""
    q = F.percentile_approx("arrdelay", [0.5, 0.9, 0.99], accuracy)
    return (flights(spark, data_dir).groupBy("uniquecarrier").agg(_n().alias("flights"), q.alias("_q"))
            .select("uniquecarrier", "flights", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_distinct_tails(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tail numbers per carrier (HyperLogLog++, relative error ``rsd``)."""
    return (flights(spark, data_dir).groupBy("uniquecarrier")
            .agg(_n().alias("flights"), F.approx_count_distinct("tailnum", rsd).alias("tails")))


def approx_heavy_routes(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all flights.

    Route counts come from one partially-aggregated pass, so they are exact
    (within any error bound); the route table is bounded by the square of
    the airport count, and the total is a window over that small table.
    """
    routes = (flights(spark, data_dir).filter(F.col("origin").isNotNull() & F.col("dest").isNotNull())
              .groupBy("origin", "dest").agg(_n().alias("flights")))
    return (routes.withColumn("_total", F.sum("flights").over(Window.partitionBy(F.lit(1))))
            .filter(F.col("flights") >= F.col("_total") * F.lit(share))
            .select("origin", "dest", "flights"))


def stratified_flight_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                             seed: int = 17) -> DataFrame:
    """A ``fraction`` Bernoulli sample of processed flights, the same rate in every month.

    Each row is kept independently, so every (year, month) stratum is sampled
    at exactly the same rate with no per-stratum coordination or shuffle.
    """
    return (flights(spark, data_dir).filter(F.rand(seed) < F.lit(fraction))
            .select("year", "month", "flightdate", "uniquecarrier", "flightnum", "origin", "dest",
                    "arrdelay", "depdelay", "isdelayed", "totaldelay"))


def delay_by_origin_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late arrivals and mean arrival delay by the state of the origin airport."""
    u = flights(spark, data_dir)
    ap = small_side(read_table(spark, data_dir, "airports").select("iata", "state"))
    return (u.join(ap, u["origin"] == ap["iata"], "left")
            .groupBy("state")
            .agg(_n().alias("flights"), F.count_if("isdelayed").alias("delayed"),
                 F.avg("arrdelay").alias("avg_arrdelay")))


def with_departure_utc(u: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights from known airports with ``dep_scheduled_utc``, the scheduled departure as an instant, and ``tz_name``.

    A wall time inside a daylight-saving gap moves forward by the gap; one
    that occurs twice takes the earlier offset.
    """
    ap = small_side(airports.select("iata", "tz_name"))
    ts = F.col("dep_scheduled_ts")
    instant = F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                               F.second(ts).cast("decimal(8,6)"), F.col("tz_name"))
    return (u.filter(ts.isNotNull()).join(ap, u["origin"] == ap["iata"], "inner").drop("iata")
            .withColumn("dep_scheduled_utc", instant))


def scheduled_departure_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled departures converted from the origin airport's local time to UTC."""
    offset = (F.unix_micros(F.from_utc_timestamp(F.col("dep_scheduled_utc"), F.col("tz_name")))
              - F.unix_micros(F.col("dep_scheduled_utc"))) / F.lit(60_000_000)
    return (with_departure_utc(flights(spark, data_dir), read_table(spark, data_dir, "airports"))
            .select("flightdate", "flightnum", "origin", "dest", "dep_scheduled_ts", "tz_name",
                    "dep_scheduled_utc", offset.cast("int").alias("utc_offset_minutes")))


def carrier_month_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked within each month by late share, ties sharing a rank."""
    rates = delay_rates(flights(spark, data_dir)).filter(
        F.col("uniquecarrier").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
    w = Window.partitionBy("year", "month").orderBy(F.col("delay_rate").desc())
    return rates.select("year", "month", "uniquecarrier", "delay_rate", F.rank().over(w).alias("rank"))


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's late share against the calendar month just before."""
    rates = delay_rates(flights(spark, data_dir)).filter(
        F.col("uniquecarrier").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
    cur = rates.select("uniquecarrier", "year", "month", "delay_rate",
                       (F.col("year") * 12 + F.col("month") - 1).alias("_ym"))
    prev = rates.select(F.col("uniquecarrier").alias("_c"), F.col("delay_rate").alias("prev_rate"),
                        (F.col("year") * 12 + F.col("month")).alias("_next_ym"))
    return (cur.join(prev, (cur["uniquecarrier"] == prev["_c"]) & (cur["_ym"] == prev["_next_ym"]), "left")
            .select("uniquecarrier", "year", "month", "delay_rate", "prev_rate",
                    (F.col("delay_rate") - F.col("prev_rate")).alias("change")))


def delay_percentiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank arrival-delay percentiles per carrier.

    ``percentile_disc`` keeps a count per distinct value in each group, so
    memory grows with the number of distinct delay minutes, not with rows.
    """
    def pct(p: float) -> Column:
        return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY arrdelay)").cast("int")

    return (flights(spark, data_dir).groupBy("uniquecarrier")
            .agg(_n().alias("flights"), pct(0.5).alias("p50"), pct(0.9).alias("p90"), pct(0.99).alias("p99")))


def daily_delay_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Airport days whose mean departure delay is more than ``threshold`` deviations from usual."""
    days = (flights(spark, data_dir).filter(F.col("origin").isNotNull() & F.col("flightdate").isNotNull())
            .groupBy("origin", "flightdate")
            .agg(_n().alias("flights"), F.avg("depdelay").alias("day_avg")))
    w = Window.partitionBy("origin")
    z = (F.col("day_avg") - F.col("_mean")) / F.col("_sd")
    return (days.withColumn("_mean", F.avg("day_avg").over(w))
            .withColumn("_sd", F.stddev_pop("day_avg").over(w))
            .filter(F.col("_sd") > 0)
            .withColumn("z", z)
            .filter(F.abs("z") > F.lit(threshold))
            .select("origin", "flightdate", "flights", "day_avg", "z"))


def rolling_7day_delay_rate(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Late share of each origin over the ``days`` calendar days ending on each flight day."""
    daily = (flights(spark, data_dir).filter(F.col("origin").isNotNull() & F.col("flightdate").isNotNull())
             .groupBy("origin", "flightdate")
             .agg(_n().alias("_n"), F.count_if("isdelayed").alias("_d"))
             .withColumn("_day", F.unix_date("flightdate")))
    w = Window.partitionBy("origin").orderBy("_day").rangeBetween(-(days - 1), 0)
    return (daily.select("origin", "flightdate", F.sum("_n").over(w).alias("flights_7d"),
                         F.sum("_d").over(w).alias("delayed_7d"))
            .withColumn("rate_7d", F.col("delayed_7d") / F.col("flights_7d")))


# ---------------------------------------------------------------- the same queries in DuckDB SQL, for tests

def _over_processed(select: str) -> str:
    from aeroflow.plans.batch import PROCESSED_FLIGHTS_SQL

    return f"WITH u AS ({PROCESSED_FLIGHTS_SQL})\n{select}"


# Late share and mean arrival delay per carrier and month.
DELAY_RATE_BY_CARRIER_MONTH_SQL = _over_processed("""
SELECT uniquecarrier, year, month, count(*) AS flights, CAST(count(*) FILTER (WHERE isdelayed) AS BIGINT) AS delayed,
       CAST(count(*) FILTER (WHERE isdelayed) AS DOUBLE) / count(*) AS delay_rate, avg(arrdelay) AS avg_arrdelay
FROM u GROUP BY ALL""")

# Per-route flights, mean delays, worst total delay, cancellations and diversions.
ROUTE_DELAY_SUMMARY_SQL = _over_processed("""
SELECT origin, dest, count(*) AS flights, avg(arrdelay) AS avg_arrdelay, avg(depdelay) AS avg_depdelay,
       max(totaldelay) AS max_totaldelay, CAST(count(*) FILTER (WHERE cancelled) AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE diverted) AS BIGINT) AS diverted
FROM u GROUP BY ALL""")

# On-time flights per calendar day.
DAILY_ON_TIME_PERFORMANCE_SQL = _over_processed("""
SELECT flightdate, count(*) AS flights, CAST(count(*) FILTER (WHERE NOT isdelayed) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE NOT isdelayed) AS DOUBLE) / count(*) AS on_time_rate
FROM u WHERE flightdate IS NOT NULL GROUP BY ALL""")

# Departure delay by origin and scheduled hour.
DEPARTURE_HOUR_PROFILE_SQL = _over_processed("""
SELECT origin, CAST(hour(dep_scheduled_ts) AS INTEGER) AS hour, count(*) AS flights,
       avg(depdelay) AS avg_depdelay, CAST(count(*) FILTER (WHERE isdelayed) AS BIGINT) AS delayed
FROM u WHERE dep_scheduled_ts IS NOT NULL GROUP BY ALL""")

# Delay minutes by cause per carrier.
DELAY_CAUSE_BREAKDOWN_SQL = _over_processed("""
SELECT uniquecarrier, CAST(sum(carrierdelay) AS BIGINT) AS carrier_minutes,
       CAST(sum(weatherdelay) AS BIGINT) AS weather_minutes, CAST(sum(nasdelay) AS BIGINT) AS nas_minutes,
       CAST(sum(securitydelay) AS BIGINT) AS security_minutes,
       CAST(sum(lateaircraftdelay) AS BIGINT) AS late_aircraft_minutes,
       CAST(sum(arrdelay) AS BIGINT) AS arrdelay_minutes
FROM u GROUP BY ALL""")

# Cancelled flights per month and code, next to all flights of the month.
CANCELLATION_SUMMARY_SQL = _over_processed("""
SELECT c.year, c.month, c.cancellationcode, c.cancelled, m.flights
FROM (SELECT year, month, cancellationcode, count(*) AS cancelled FROM u WHERE cancelled GROUP BY ALL) c
JOIN (SELECT year, month, count(*) AS flights FROM u GROUP BY ALL) m
  ON c.year IS NOT DISTINCT FROM m.year AND c.month IS NOT DISTINCT FROM m.month""")

# Departures, late arrivals, mean taxi-out and destinations per origin.
AIRPORT_DEPARTURE_SUMMARY_SQL = _over_processed("""
SELECT origin, count(*) AS departures, CAST(count(*) FILTER (WHERE isdelayed) AS BIGINT) AS delayed,
       avg(taxiout) AS avg_taxiout, count(DISTINCT dest) AS destinations
FROM u GROUP BY ALL""")

# The ten routes with the most arrival delay minutes.
TOP_DELAYED_ROUTES_SQL = _over_processed("""
SELECT CAST(row_number() OVER (ORDER BY arr_minutes DESC, origin, dest) AS INTEGER) AS rank,
       origin, dest, arr_minutes, flights
FROM (SELECT origin, dest, CAST(sum(arrdelay) AS BIGINT) AS arr_minutes, count(*) AS flights
      FROM u WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY ALL)
ORDER BY arr_minutes DESC, origin, dest LIMIT 10""")

# Flights ranked up to 3 by total delay per day, ties included.
WORST_FLIGHTS_PER_DAY_SQL = _over_processed("""
SELECT flightdate, CAST(rank AS INTEGER) AS rank, flightnum, origin, dest, uniquecarrier, totaldelay
FROM (SELECT *, rank() OVER (PARTITION BY flightdate ORDER BY totaldelay DESC) AS rank
      FROM u WHERE flightdate IS NOT NULL)
WHERE rank <= 3""")

# Carrier scorecard with carrier names.
CARRIER_SCORECARD_SQL = _over_processed("""
SELECT s.uniquecarrier, c.description, s.flights, s.delay_rate, s.avg_totaldelay
FROM (SELECT uniquecarrier, count(*) AS flights, CAST(count(*) FILTER (WHERE isdelayed) AS DOUBLE) / count(*) AS delay_rate,
             avg(totaldelay) AS avg_totaldelay FROM u GROUP BY ALL) s
LEFT JOIN carriers c ON s.uniquecarrier = c.code""")

# Late share by origin airport state.
DELAY_BY_ORIGIN_STATE_SQL = _over_processed("""
SELECT a.state, count(*) AS flights, CAST(count(*) FILTER (WHERE isdelayed) AS BIGINT) AS delayed,
       avg(arrdelay) AS avg_arrdelay
FROM u LEFT JOIN airports a ON u.origin = a.iata GROUP BY ALL""")

# Exact nearest-rank arrival-delay percentiles per carrier.
DELAY_PERCENTILES_EXACT_SQL = _over_processed("""
SELECT uniquecarrier, count(*) AS flights,
       CAST(quantile_disc(arrdelay, 0.5) AS INTEGER) AS p50,
       CAST(quantile_disc(arrdelay, 0.9) AS INTEGER) AS p90,
       CAST(quantile_disc(arrdelay, 0.99) AS INTEGER) AS p99
FROM u GROUP BY ALL""")

_RATES = """r AS (SELECT uniquecarrier, year, month, CAST(count(*) FILTER (WHERE isdelayed) AS DOUBLE) / count(*) AS delay_rate
              FROM u WHERE uniquecarrier IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY ALL)"""

# Carriers ranked by late share within each month.
CARRIER_MONTH_RANK_SQL = _over_processed(f""", {_RATES}
SELECT year, month, uniquecarrier, delay_rate,
       CAST(rank() OVER (PARTITION BY year, month ORDER BY delay_rate DESC) AS INTEGER) AS rank
FROM r""").replace("\n, r AS", ", r AS")

# Change of each carrier's late share from the previous calendar month.
MONTH_OVER_MONTH_CHANGE_SQL = _over_processed(f""", {_RATES}
SELECT a.uniquecarrier, a.year, a.month, a.delay_rate, b.delay_rate AS prev_rate,
       a.delay_rate - b.delay_rate AS change
FROM r a LEFT JOIN r b ON a.uniquecarrier = b.uniquecarrier
 AND a.year * 12 + a.month - 1 = b.year * 12 + b.month""").replace("\n, r AS", ", r AS")

# Seven-day rolling late share per origin.
ROLLING_7DAY_DELAY_RATE_SQL = _over_processed("""
SELECT origin, flightdate, CAST(flights_7d AS BIGINT) AS flights_7d, CAST(delayed_7d AS BIGINT) AS delayed_7d,
       CAST(delayed_7d AS DOUBLE) / flights_7d AS rate_7d
FROM (SELECT origin, flightdate,
             sum(n) OVER w AS flights_7d, sum(d) OVER w AS delayed_7d
      FROM (SELECT origin, flightdate, count(*) AS n, count(*) FILTER (WHERE isdelayed) AS d
            FROM u WHERE origin IS NOT NULL AND flightdate IS NOT NULL GROUP BY ALL)
      WINDOW w AS (PARTITION BY origin ORDER BY flightdate RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))""")

# Airport days far from their airport's usual mean departure delay.
DAILY_DELAY_ANOMALIES_SQL = _over_processed("""
SELECT origin, flightdate, flights, day_avg, (day_avg - m) / sd AS z
FROM (SELECT *, avg(day_avg) OVER (PARTITION BY origin) AS m, stddev_pop(day_avg) OVER (PARTITION BY origin) AS sd
      FROM (SELECT origin, flightdate, count(*) AS flights, avg(depdelay) AS day_avg
            FROM u WHERE origin IS NOT NULL AND flightdate IS NOT NULL GROUP BY ALL))
WHERE sd > 0 AND abs((day_avg - m) / sd) > 3""")
