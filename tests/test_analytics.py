import math

import pytest
from pyspark.sql import functions as F

from aeroflow.plans import analytics as A
from aeroflow.plans import batch as B
from aeroflow.plans import rotations
from tests.conftest import assert_same_rows, duck

WITH_SQL = [
    ("delay_rate_by_carrier_month", A.DELAY_RATE_BY_CARRIER_MONTH_SQL),
    ("route_delay_summary", A.ROUTE_DELAY_SUMMARY_SQL),
    ("daily_on_time_performance", A.DAILY_ON_TIME_PERFORMANCE_SQL),
    ("departure_hour_profile", A.DEPARTURE_HOUR_PROFILE_SQL),
    ("delay_cause_breakdown", A.DELAY_CAUSE_BREAKDOWN_SQL),
    ("cancellation_summary", A.CANCELLATION_SUMMARY_SQL),
    ("airport_departure_summary", A.AIRPORT_DEPARTURE_SUMMARY_SQL),
    ("top_delayed_routes", A.TOP_DELAYED_ROUTES_SQL),
    ("worst_flights_per_day", A.WORST_FLIGHTS_PER_DAY_SQL),
    ("carrier_scorecard", A.CARRIER_SCORECARD_SQL),
    ("delay_by_origin_state", A.DELAY_BY_ORIGIN_STATE_SQL),
    ("delay_percentiles_exact", A.DELAY_PERCENTILES_EXACT_SQL),
    ("carrier_month_rank", A.CARRIER_MONTH_RANK_SQL),
    ("month_over_month_change", A.MONTH_OVER_MONTH_CHANGE_SQL),
    ("rolling_7day_delay_rate", A.ROLLING_7DAY_DELAY_RATE_SQL),
    ("daily_delay_anomalies", A.DAILY_DELAY_ANOMALIES_SQL),
]


@pytest.mark.parametrize("name,sql", WITH_SQL, ids=[n for n, _ in WITH_SQL])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(A, name)(spark, data_dir), duck(data_dir, sql))


@pytest.mark.parametrize("name,sql", [("flight_rejects", B.FLIGHT_REJECTS_SQL),
                                      ("duplicate_flight_keys", B.DUPLICATE_FLIGHT_KEYS_SQL)])
def test_batch_reports_match_sql(spark, odd_dir, name, sql):
    assert_same_rows(getattr(B, name)(spark, odd_dir), duck(odd_dir, sql))


def _u_rows(spark, data_dir, *cols):
    return [tuple(r) for r in A.flights(spark, data_dir).select(*cols).collect()]


def test_approx_quantiles_within_rank_error(spark, small_dir):
    got = {r.uniquecarrier: r for r in A.approx_delay_quantiles(spark, small_dir).collect()}
    values = {}
    for c, d in _u_rows(spark, small_dir, "uniquecarrier", "arrdelay"):
        values.setdefault(c, []).append(d)
    for c, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[c].flights == n
        for p, v in ((0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)):
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            assert lo <= (p + 0.01) * n + 1 and hi >= (p - 0.01) * n - 1, (c, p, v)


def test_approx_distinct_tails_within_five_percent(spark, mid_dir):
    got = {r.uniquecarrier: r.tails for r in A.approx_distinct_tails(spark, mid_dir).collect()}
    exact = {}
    for c, t in _u_rows(spark, mid_dir, "uniquecarrier", "tailnum"):
        if t is not None:
            exact.setdefault(c, set()).add(t)
    for c, tails in exact.items():
        assert abs(got[c] - len(tails)) <= max(1, 0.05 * len(tails))


def test_heavy_routes(spark, small_dir):
    rows = [r for r in _u_rows(spark, small_dir, "origin", "dest") if r[0] is not None and r[1] is not None]
    n = len(rows)
    counts = {}
    for r in rows:
        counts[r] = counts.get(r, 0) + 1
    got = {(r.origin, r.dest): r.flights for r in A.approx_heavy_routes(spark, small_dir).collect()}
    for route, c in counts.items():
        if c >= 0.01 * n:
            assert route in got and abs(got[route] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert route not in got


def test_stratified_sample_bounds(spark, mid_dir):
    u = A.flights(spark, mid_dir)
    total = {(r.year, r.month): r["count"] for r in u.groupBy("year", "month").count().collect()}
    kept = {(r.year, r.month): r["count"]
            for r in A.stratified_flight_sample(spark, mid_dir).groupBy("year", "month").count().collect()}
    for k, n in total.items():
        assert abs(kept.get(k, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def _components_brute(edges):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    comp = {}
    for start in sorted(adj):
        if start in comp:
            continue
        seen, stack = {start}, [start]
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        label = min(seen)
        for x in seen:
            comp[x] = (label, len(seen))
    return comp


def test_streaks_and_chains_match_brute_force(spark, small_dir):
    u = A.flights(spark, small_dir).filter(F.col("tailnum").isNotNull() & F.col("dep_scheduled_ts").isNotNull())
    by_tail = {}
    for r in u.collect():
        by_tail.setdefault(r.tailnum, []).append(r)

    def key(r):
        return tuple((v is not None, v) for v in (r.dep_scheduled_ts, r.origin, r.dest, r.flightnum))

    streaks, chains = {}, set()
    for t, rs in by_tail.items():
        rs.sort(key=key)
        best = run = 0
        for r in rs:
            run = run + 1 if r.isdelayed else 0
            best = max(best, run)
        streaks[t] = (len(rs), sum(1 for r in rs if r.isdelayed), best)
        chain = [rs[0]]
        for r in rs[1:] + [None]:
            if r is not None and (r.lateaircraftdelay or 0) > 0:
                chain.append(r)
                continue
            if len(chain) >= 2:
                chains.add((t, chain[0].dep_scheduled_ts, chain[-1].dep_scheduled_ts, len(chain),
                            sum(c.lateaircraftdelay for c in chain[1:]) + chain[0].lateaircraftdelay,
                            sum(c.arrdelay for c in chain)))
            chain = [r]
    got = {r.tailnum: (r.flights, r.delayed, r.longest_streak)
           for r in rotations.delay_streaks_by_tail(spark, small_dir).collect()}
    assert got == streaks
    got_chains = {tuple(r) for r in rotations.delay_propagation_chains(spark, small_dir).collect()}
    assert got_chains == chains


def test_turnarounds_match_brute_force(spark, small_dir):
    u = A.flights(spark, small_dir).filter(F.col("tailnum").isNotNull() & F.col("dep_scheduled_ts").isNotNull())
    by_tail = {}
    for r in u.collect():
        by_tail.setdefault(r.tailnum, []).append(r)

    def key(r):
        return tuple((v is not None, v) for v in (r.dep_scheduled_ts, r.origin, r.dest, r.flightnum))

    want = set()
    for t, rs in by_tail.items():
        rs.sort(key=key)
        prev = None
        for r in rs:
            gap = None if prev is None else int((r.dep_scheduled_ts - prev.dep_scheduled_ts).total_seconds() // 60)
            want.add((t, r.dep_scheduled_ts, r.origin, r.dest, r.flightnum,
                      None if prev is None else prev.dest, None if prev is None else prev.dep_scheduled_ts, gap,
                      None if prev is None or prev.dest is None or r.origin is None else prev.dest == r.origin))
            prev = r
    got = {tuple(r) for r in rotations.tail_turnarounds(spark, small_dir).collect()}
    assert got == want


def test_streaks_cross_days(spark):
    import datetime as dt

    # Made-up flights of one aircraft over four days: late runs cross day boundaries.
    pattern = [[True, True], [False, True], [True, True, True], [True, False]]
    rows = []
    for d, day in enumerate(pattern):
        for i, late in enumerate(day):
            rows.append(("N1", dt.datetime(2008, 1, 1 + d, 6 + i), "AAA", "BBB", i, late))
    u = spark.createDataFrame(rows, "tailnum string, dep_scheduled_ts timestamp_ntz, origin string, dest string, "
                                    "flightnum int, isdelayed boolean")
    (r,) = rotations.delay_streaks(u).collect()
    assert (r.flights, r.delayed, r.longest_streak) == (9, 7, 5)


def test_chains_cross_days(spark):
    import datetime as dt

    # Made-up flights of one aircraft: the first flight already carries late-aircraft delay,
    # and a chain continues from the last flight of day 1 into day 2.
    rows = [("N1", dt.datetime(2008, 1, 1, 6), 5, 10), ("N1", dt.datetime(2008, 1, 1, 9), 7, 20),
            ("N1", dt.datetime(2008, 1, 1, 20), 0, 30), ("N1", dt.datetime(2008, 1, 2, 6), 4, 40),
            ("N1", dt.datetime(2008, 1, 2, 9), 0, 50)]
    u = spark.createDataFrame(
        [(t, ts, "AAA", "BBB", i, late, arr) for i, (t, ts, late, arr) in enumerate(rows)],
        "tailnum string, dep_scheduled_ts timestamp_ntz, origin string, dest string, flightnum int, "
        "lateaircraftdelay int, arrdelay int")
    got = sorted(tuple(r) for r in rotations.propagation_chains(u).collect())
    assert got == [("N1", dt.datetime(2008, 1, 1, 6), dt.datetime(2008, 1, 1, 9), 2, 12, 30),
                   ("N1", dt.datetime(2008, 1, 1, 20), dt.datetime(2008, 1, 2, 6), 2, 4, 70)]


@pytest.mark.parametrize("name", ["unknown_airport_codes", "unknown_carrier_codes", "impossible_flight_dates",
                                  "landing_partition_map"])
def test_quality_reports_match_sql(spark, odd_dir, name):
    from aeroflow.plans import quality

    assert_same_rows(getattr(quality, name)(spark, odd_dir), duck(odd_dir, getattr(quality, name.upper() + "_SQL")))
