"""Runs of alerts per route: any cut into micro-batches and any restart give the result of a plain search."""

import datetime as dt

from aeroflow.operators import alerts as A
from aeroflow.plans import consumer
from aeroflow.streaming import route_runs


def by_search(spark, folder):
    """All alerts of a route in order of time, cut at gaps of six hours."""
    records = consumer.exactly_once_records(consumer.deliveries(spark, folder))
    routes = {}
    for r in A.build_alerts(records, keep=("arrival_ts",)).filter("arrival_ts IS NOT NULL").collect():
        route = (r.origin.strip().upper(), r.dest.strip().upper())
        routes.setdefault(route, []).append((r.arrival_ts, str((r.flightdate, r.uniquecarrier, r.flightnum))))
    found = set()
    for route, alerts in routes.items():
        alerts.sort()
        run = []
        for alert in [*alerts, (dt.datetime.max, None)]:
            if run and alert[0] - run[-1][0] >= dt.timedelta(hours=6):
                flights = {f for _, f in run}
                if len(flights) > 1:
                    found.add((*route, run[0][0], run[-1][0], len(run), len(flights)))
                run = []
            run.append(alert)
    return found


def test_runs_of_a_day_equal_runs_of_single_alerts(spark):
    """Made-up alerts at the edges of the day's parts, before 1970 too, with repeats and a route without names."""
    hour = 3600 * 1_000_000
    times = [0, 1, 6 * hour - 1, 6 * hour, 12 * hour - 1, 12 * hour, 18 * hour, 24 * hour - 1]
    chosen = [[t for i, t in enumerate(times) if mask >> i & 1] for mask in range(1, 2 ** len(times))]
    alerts = [("A" if n % 5 else None, None if n % 7 == 0 else "B", n - 100, at, f"f{at % 3}")
              for n, some in enumerate(chosen) for at in ((n - 100) * 24 * hour + t for t in [*some, some[0]])]
    want = {}
    for *day, at, flight in alerts:
        want.setdefault(tuple(day), []).append((at, at, 1, [flight]))
    got = route_runs.day_runs(spark.createDataFrame(alerts, "origin string, dest string, day long, at long, flight string"))
    assert (sorted(map(str, map(tuple, got.collect())))
            == sorted(str((*day, *run)) for day, single in want.items() for run in route_runs.join_runs(single)))


def test_a_late_alert_joins_two_runs():
    hour = 3600 * 1_000_000
    apart = route_runs.join_runs([(0, 0, 1, ["a"]), (10 * hour, 10 * hour, 1, ["b"])])
    assert len(apart) == 2
    assert route_runs.join_runs([*apart, (5 * hour, 5 * hour, 1, ["a"])]) == [(0, 10 * hour, 3, ["a", "b"])]
    assert len(route_runs.join_runs([(0, 0, 1, ["a"]), (6 * hour, 6 * hour, 1, ["a"])])) == 2


def test_joining_a_long_run_sorts_its_flights_once():
    class Flight(str):
        """Counts comparisons."""

        compared = 0

        def __lt__(self, other):
            Flight.compared += 1
            return str.__lt__(self, other)

    n = 1000
    joined = route_runs.join_runs([(k, k, 1, [Flight(k * 7919 % n)]) for k in range(n)])
    assert joined == [(0, n - 1, n, sorted(str(k) for k in range(n)))]
    assert Flight.compared < 20 * n
