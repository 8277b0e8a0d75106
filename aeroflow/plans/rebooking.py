"""The next way to get there: what passengers of cancelled flights can still take."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroflow import schemas as S
from aeroflow.operators.joins import small_side
from aeroflow.plans.batch import landed_flights, raw_flights
from aeroflow.plans.connections import DAY, SHORTEST, local_time, timetable, took_place
from aeroflow.session import shared_dir

TRIP = ["origin", "dest", "since"]
#: Flights of a period, at least, where flights are rare.
PERIOD_FLIGHTS = 50_000


def earliest_arrivals(offers: DataFrame, asked: DataFrame) -> DataFrame:
    """For each asked (origin, dest, since): ``reached``, the earliest arrival of a flight leaving at ``since`` or later.

    ``offers`` holds origin, dest, departs and arrives in minutes.  Flights and
    questions are first reduced to one row per route and minute, so a busy
    route's running minimum covers its minutes, however many flights it has.
    Questions without an answer are left out.
    """
    rows = (offers.select("origin", "dest", F.col("departs").alias("since"), "arrives", F.lit(False).alias("asked"))
            .unionByName(asked.select(*TRIP, F.lit(None).cast("bigint").alias("arrives"), F.lit(True).alias("asked")))
            .groupBy(*TRIP).agg(F.min("arrives").alias("arrives"), F.bool_or("asked").alias("asked")))
    later = Window.partitionBy("origin", "dest").orderBy(F.col("since").desc())
    return (rows.withColumn("reached", F.min("arrives").over(later)).filter(F.col("asked") & F.col("reached").isNotNull())
            .select(*TRIP, "reached"))


def changes_in_period(offers: pd.DataFrame, trips: pd.DataFrame, change_minutes: int) -> np.ndarray:
    """For each trip the earliest arrival with one change among ``offers``; the largest integer if there is none."""
    none = np.iinfo(np.int64).max
    if offers.empty:
        return np.full(len(trips), none)
    ends = pd.concat([offers["origin"], offers["dest"], trips["origin"], trips["dest"]])
    codes, names = pd.factorize(ends)
    origin, dest, start, goal = np.split(codes.astype(np.int64), np.cumsum([len(offers), len(offers), len(trips)]))
    first = min(offers["departs"].min(), trips["since"].min())
    departs, arrives, since = (c.to_numpy() - first for c in (offers["departs"], offers["arrives"], trips["since"]))
    late = max(arrives.max(), since.max()) + change_minutes + 1  # after every moment asked for
    # Flights by route and departure, each with the earliest arrival of its route from there on.
    route = origin * len(names) + dest
    order = np.lexsort((departs, route))
    route, departs = route[order], departs[order]
    soonest = np.minimum.accumulate((route * late + arrives[order])[::-1])[::-1] - route * late
    moments = route * late + departs

    def reach(asked: np.ndarray, at: np.ndarray) -> np.ndarray:
        k = np.minimum(np.searchsorted(moments, asked * late + at), len(route) - 1)
        return np.where((route[k] == asked) & (departs[k] >= at), soonest[k], late)

    routes = np.unique(route)
    changed = np.full(len(trips), late)
    by_start = np.argsort(start, kind="stable")
    for asked in np.split(by_start, np.flatnonzero(np.diff(start[by_start])) + 1):
        here = start[asked[0]] * len(names)
        via = routes[np.searchsorted(routes, here):np.searchsorted(routes, here + len(names))] - here
        for some in np.array_split(asked, len(asked) // 1000 + 1) if len(via) else ():
            there = reach(here + via, since[some, None])
            ready = np.minimum(there + change_minutes, late)
            changed[some] = reach(via * len(names) + goal[some, None], ready).min(axis=1)
    return np.where(changed < late, changed + first, none)


def soon_changed(offers: DataFrame, trips: DataFrame, change_minutes: int) -> DataFrame:
    """``trips`` with ``changed``, the earliest arrival with one change by flights that leave soon, and ``settled``.

    Time is cut into periods of whole days.  A trip is compared with the
    flights of its own period and the next.  Any other flight leaves, and so
    arrives, after ``until``: a trip that gets there by then is settled.
    """
    found = offers.agg(F.count("*"), F.count_distinct(F.floor(F.col("departs") / DAY)), F.max("departs")).first()
    length = DAY * max(1, -(-PERIOD_FLIGHTS * found[1] // max(1, found[0])))
    last = found[2] or 0
    period = F.floor(F.col("departs") / length)
    near = offers.withColumn("period", F.explode(F.array(period - 1, period)))

    def judge(flights: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if asked.empty:
            return asked[TRIP].assign(changed=None, settled=None)
        changed = changes_in_period(flights, asked, change_minutes)
        until = (asked["period"] + 2) * length
        return asked[TRIP].assign(changed=pd.Series(changed, asked.index, "Int64").where(changed < np.iinfo(np.int64).max),
                                  settled=(changed <= until) | (until > last))

    return (near.groupBy("period").cogroup(trips.withColumn("period", F.floor(F.col("since") / length)).groupBy("period"))
            .applyInPandas(judge, "origin string, dest string, since bigint, changed bigint, settled boolean"))


def rebook(flights: DataFrame, change_minutes: int = SHORTEST) -> DataFrame:
    """For each cancelled flight the earliest arrival by a later direct flight, and by one or two flights.

    Of the flights to an airport where passengers could change, only the one
    that arrives first matters, as every onward flight that another one
    reaches can be caught from it too.  Most passengers arrive by flights that
    leave soon, which :func:`soon_changed` looks up period by period.  Each
    other cancelled flight has one question for each such airport, not one for
    each pair of flights, and airports reached no earlier than the direct
    flight arrives are not asked for.
    """
    shared_dir(flights.sparkSession)
    planned = (timetable(flights).filter(F.col("arrives").isNotNull())
               .select(*S.FLIGHT_KEY, "cancelled", "diverted", "departs", "arrives").checkpoint())
    offers = planned.filter(took_place()).select("origin", "dest", "departs", "arrives")
    cancelled = planned.filter("cancelled").withColumn("since", F.col("departs") + 1)
    trips = cancelled.select(*TRIP).distinct()
    soon = soon_changed(offers, trips, change_minutes).checkpoint()
    routes = small_side(offers.select("origin", "dest").distinct().checkpoint())  # at most one row per pair of airports
    changes = (soon.filter("NOT settled").select(*TRIP).join(routes.select("origin", F.col("dest").alias("via")), "origin")
               .join(routes.select(F.col("origin").alias("via"), "dest"), ["via", "dest"]))
    first = earliest_arrivals(offers, trips.unionByName(
        changes.select("origin", F.col("via").alias("dest"), "since")).distinct()).checkpoint()
    direct = trips.join(first, TRIP, "left").withColumnRenamed("reached", "direct")
    onward = (changes.join(first.withColumnRenamed("dest", "via"), ["origin", "via", "since"])
              .join(direct, TRIP).withColumn("ready", F.col("reached") + change_minutes).drop("reached")
              .filter(F.col("direct").isNull() | (F.col("ready") < F.col("direct"))))
    second = earliest_arrivals(offers, onward.select(F.col("via").alias("origin"), "dest", F.col("ready").alias("since")).distinct())
    changed = (onward.join(second.select(F.col("origin").alias("via"), "dest", F.col("since").alias("ready"), "reached"),
                           ["via", "dest", "ready"])
               .select(*TRIP, F.col("reached").alias("changed")).unionByName(soon.select(*TRIP, "changed"))
               .groupBy(*TRIP).agg(F.min("changed").alias("changed")))
    best = F.least("direct", "changed")
    return (cancelled.join(direct, TRIP, "left").join(changed, TRIP, "left")
            .select(*S.FLIGHT_KEY, local_time(F.col("arrives")).alias("scheduled_arrival"),
                    local_time(F.col("direct")).alias("direct_arrival"), local_time(best).alias("best_arrival"),
                    (best - F.col("arrives")).alias("delay_minutes")))


def rebook_cancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The soonest that passengers of each cancelled flight can still arrive."""
    return rebook(landed_flights(raw_flights(spark, data_dir)))
