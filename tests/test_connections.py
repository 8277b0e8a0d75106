"""Missed connections against a search over all pairs of flights."""

import datetime as dt

from aeroflow import schemas as S
from aeroflow.plans import batch, connections


def by_pairs(rows):
    flights = [r for r in rows if not r.cancelled and not r.diverted and r.dep_scheduled_ts and r.origin and r.dest]
    minute, counts = dt.timedelta(minutes=1), {}
    departures = {}
    for f in flights:
        departures.setdefault(f.origin, []).append(f.dep_scheduled_ts)
    for f in flights:
        hhmm = str(f.crsarrtime).rjust(4, "0")[:4] if f.crsarrtime is not None else ""
        if not hhmm.isdigit() or int(hhmm[:2]) > 23 or int(hhmm[2:]) > 59:
            continue
        arrives = f.dep_scheduled_ts.replace(hour=int(hhmm[:2]), minute=int(hhmm[2:]))
        if arrives <= f.dep_scheduled_ts:
            arrives += dt.timedelta(days=1)
        for departs in departures.get(f.dest, []):
            if 30 * minute <= departs - arrives <= 180 * minute:
                n = counts.setdefault(f.dest, [0, 0])
                n[0] += 1
                n[1] += departs < arrives + (30 + f.arrdelay) * minute
    return {airport: tuple(n) for airport, n in counts.items()}


def test_missed_connections_equal_all_pairs(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = batch.processed_flights(batch.raw_flights(spark, folder)).collect()
        got = {r.airport: (r.connections, r.missed) for r in connections.missed_connections(spark, folder).collect()}
        assert got == by_pairs(rows)


def test_edges_of_the_window(spark):
    """Made up for the test: one arrival at 10:00 with a delay of 20 minutes, and departures around it."""
    def flight(origin, dest, hour, minute, arrival=None, delay=0):
        row = dict.fromkeys(S.PROCESSED_COLUMNS)
        return row | {"origin": origin, "dest": dest, "dep_scheduled_ts": dt.datetime(2008, 1, 1, hour, minute),
                      "crsarrtime": arrival, "arrdelay": delay}

    rows = [flight("A", "B", 9, 0, 1000, 20), *(flight("B", "C", *t) for t in ((10, 29), (10, 30), (10, 49), (10, 50), (13, 0), (13, 1)))]
    u = spark.createDataFrame(rows, S.PROCESSED_SCHEMA)
    assert [tuple(r) for r in connections.missed_connections_of(u).collect()] == [("B", 4, 2, 0.5)]
    assert connections.missed_connections_of(u.limit(0)).count() == 0
