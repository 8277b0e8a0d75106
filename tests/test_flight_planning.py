"""Rebooking and flights in the air against searches over all flights."""

import bisect
import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aeroflow import schemas as S
from aeroflow.plans import airspace, batch, rebooking
from aeroflow.plans.analytics import with_departure_utc

MINUTE, DAY = dt.timedelta(minutes=1), dt.timedelta(days=1)


def arrival(f):
    """The first moment after the departure that shows the scheduled arrival time, if that is valid."""
    hhmm = str(f.crsarrtime).rjust(4, "0")[:4] if f.crsarrtime is not None else ""
    if not hhmm.isdigit() or int(hhmm[:2]) > 23 or int(hhmm[2:]) > 59:
        return None
    at = f.dep_scheduled_ts.replace(hour=int(hhmm[:2]), minute=int(hhmm[2:]))
    return at if at > f.dep_scheduled_ts else at + DAY


def rebooked(rows):
    """Every later flight and every pair of flights of each cancelled one."""
    flights = [(f, arrival(f)) for f in rows if f.dep_scheduled_ts and f.origin and f.dest]
    flights = [(f, at) for f, at in flights if at]
    leaving = defaultdict(list)
    for f, at in flights:
        if not f.cancelled and not f.diverted:
            leaving[f.origin].append((f.dep_scheduled_ts, at, f.dest))
    for options in leaving.values():
        options.sort()
    out = {}
    for f, at in flights:
        if f.cancelled:
            options = leaving[f.origin]
            direct, best = dt.datetime.max, dt.datetime.max
            for _, there, via in options[bisect.bisect_left(options, (f.dep_scheduled_ts + MINUTE,)):]:
                if via == f.dest:
                    direct = min(direct, there)
                onward = leaving[via]
                for leaves, arrives, to in onward[bisect.bisect_left(onward, (there + 30 * MINUTE,)):]:
                    if leaves >= best:
                        break
                    if to == f.dest:
                        best = min(best, arrives)
            best = min(best, direct)
            none = dt.datetime.max
            out[tuple(f[k] for k in S.FLIGHT_KEY)] = (
                at, None if direct == none else direct, None if best == none else best,
                None if best == none else (best - at) // MINUTE)
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_rebooking_equals_all_pairs(spark, request, folder):
    folder = request.getfixturevalue(folder)
    want = rebooked(batch.landed_flights(batch.raw_flights(spark, folder)).collect())
    got = {tuple(r)[:4]: tuple(r)[4:] for r in rebooking.rebook_cancelled_flights(spark, folder).collect()}
    assert got == want and any(b != d for _, d, b, _ in want.values())


def flight(origin, dest, departs, arrives, **values):
    """A flight made up for the test, on one day."""
    row = dict.fromkeys(S.PROCESSED_COLUMNS)
    return row | {"flightdate": dt.date(2008, 1, 1), "flightnum": departs, "origin": origin, "dest": dest, "crsarrtime": arrives,
                  "dep_scheduled_ts": dt.datetime(2008, 1, 1, departs // 100, departs % 100)} | values


def test_times_to_change_planes(spark):
    flights = [flight("A", "B", 800, 900, cancelled=True), flight("A", "B", 800, 905), flight("A", "B", 1500, 1600),
               flight("A", "C", 801, 900), flight("C", "B", 929, 1000), flight("C", "B", 930, 1030),
               flight("A", "D", 805, 830, diverted=True), flight("D", "B", 900, 930), flight("B", "A", 700, 730, cancelled=True)]
    u = spark.createDataFrame(flights, S.PROCESSED_SCHEMA)
    got = {r.origin: (r.direct_arrival, r.best_arrival, r.delay_minutes) for r in rebooking.rebook(u).collect()}
    assert got == {"A": (dt.datetime(2008, 1, 1, 16), dt.datetime(2008, 1, 1, 10, 30), 90), "B": (None, None, None)}
    assert rebooking.rebook(u.limit(0)).count() == 0


def test_changes_by_day_equal_all_pairs(spark, small_dir, monkeypatch):
    monkeypatch.setattr(rebooking, "PERIOD_FLIGHTS", 1)
    want = rebooked(batch.landed_flights(batch.raw_flights(spark, small_dir)).collect())
    got = {tuple(r)[:4]: tuple(r)[4:] for r in rebooking.rebook_cancelled_flights(spark, small_dir).collect()}
    assert got == want


def test_flights_that_leave_soon_settle_a_trip(spark, monkeypatch):
    monkeypatch.setattr(rebooking, "PERIOD_FLIGHTS", 1)
    day = 24 * 60
    offers = [(a, b, d * day + at, d * day + at + 60) for d in range(9) for a, b, at in (("A", "C", 600), ("C", "B", 690), ("D", "C", 60))]
    offers += [("C", "E", 8 * day, 8 * day + 60)]
    trips = [("A", "B", 600), ("A", "B", 601), ("A", "E", 5), ("A", "E", 7 * day), ("B", "A", 5), ("Z", "B", 8 * day)]
    got = rebooking.soon_changed(spark.createDataFrame(offers, "origin string, dest string, departs long, arrives long"),
                                 spark.createDataFrame(trips, "origin string, dest string, since long"), 30)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == {
        trips[0]: (750, True), trips[1]: (day + 750, True), trips[2]: (None, False), trips[3]: (8 * day + 60, True),
        trips[4]: (None, False), trips[5]: (None, True)}


def peaks(intervals):
    """The number in the air at every take-off, landing and midnight."""
    moments = sorted({m for off, on in intervals for m in (off, on, off - off % 86400)})
    offs, ons = sorted(off for off, _ in intervals), sorted(on for _, on in intervals)
    out = {}
    for day in {off // 86400 for off in offs}:
        levels = [(bisect.bisect_right(offs, m) - bisect.bisect_right(ons, m), -m) for m in moments if m // 86400 == day]
        peak, back = max(levels)
        out[dt.date(1970, 1, 1) + day * DAY] = (sum(off // 86400 == day for off in offs), peak, -back)
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_peaks_equal_a_count_at_every_moment(spark, request, folder):
    folder = request.getfixturevalue(folder)
    airports = spark.read.parquet(f"{folder}/airports.parquet")
    flights = with_departure_utc(batch.landed_flights(batch.raw_flights(spark, folder)), airports)
    rows = flights.withColumn("at", F.unix_seconds("dep_scheduled_utc")).collect()
    intervals = [(r["at"] + 60 * (r.depdelay + r.taxiout), r["at"] + 60 * (r.depdelay + r.taxiout + r.airtime))
                 for r in rows if not r.cancelled and (r.airtime or 0) > 0 and r.taxiout is not None]
    got = airspace.airborne_peak_by_day(spark, folder).withColumn("peak_at", F.unix_seconds("peak_at"))
    assert {r.utc_date: tuple(r)[1:] for r in got.collect()} == peaks(intervals)


def test_flights_of_the_day_before_count(spark):
    airports = spark.createDataFrame([("A", "UTC")], "iata string, tz_name string")
    flown = {"airtime": 120, "taxiout": 0, "depdelay": 0}
    flights = [flight("A", "B", 2300, None, **flown), flight("A", "B", 2301, None, **flown),
               flight("A", "B", 100, None, **flown | {"depdelay": 1440})]
    u = spark.createDataFrame(flights, S.PROCESSED_SCHEMA)
    got = [tuple(r) for r in airspace.airborne_peaks(u, airports).orderBy("utc_date").select(
        F.dayofmonth("utc_date"), "takeoffs", "peak", F.date_format("peak_at", "dd HH:mm")).collect()]
    # The flight of 23:00 lands at 01:00, just as the third takes off.
    assert got == [(1, 2, 2, "01 23:01"), (2, 1, 2, "02 00:00")]
