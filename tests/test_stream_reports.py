import datetime as dt

import pytest
from pyspark.sql import functions as F

from aeroflow.functions import payloads as P
from aeroflow.plans import consumer as Q
from aeroflow.streaming import reports as R

REPORTS = [
    (R.alert_counts_hourly, R.finish_alert_counts_hourly, ["w", "alert_type"]),
    (R.event_rate_by_key, R.finish_event_rate_by_key, ["partition_key", "w"]),
    (R.dedup_alerts, R.finish_dedup_alerts, R.IDENTITY),
    (R.running_quality, lambda d: d, ["partition_key"]),
    (R.distinct_flights_hourly, R.finish_distinct_flights_hourly, ["w"]),
]


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_a_stream_without_alerts_has_an_empty_report(spark, small_dir, tmp_path):
    schema = R.alert_counts_hourly(R.exactly_once_stream(Q.deliveries(spark, small_dir))).schema
    assert R.latest_results(spark, str(tmp_path / "none"), ["w", "alert_type"], schema).count() == 0


def test_running_quality_sums_to_distinct_items(spark, small_dir):
    got = R.stream_running_quality(spark, small_dir).agg(F.sum(F.col("processed") + F.col("bad_dq") + F.col("failed")))
    items = Q.distinct_deliveries(Q.deliveries(spark, small_dir)).selectExpr("sum(size(records))").first()[0]
    assert got.first()[0] == items


def test_distinct_flights_close_to_exact(spark, mid_dir):
    got = {r.window_start: r.flights for r in R.approx_distinct_flights_stream(spark, mid_dir).collect()}
    recs = R.exactly_once_stream(Q.deliveries(spark, mid_dir)).filter(F.col("outcome") == "processed")
    flight = F.to_json(F.struct(*[P.variant_text(F.col(f"f_{f}")).alias(f)
                                  for f in ("flightdate", "uniquecarrier", "flightnum", "origin", "dest")]))
    exact = {r.w.start: r.n for r in recs.groupBy(F.window("arrival_ts", "1 hour").alias("w"))
             .agg(F.count_distinct(flight).alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(1, 0.05 * n)


def test_late_records_against_brute_force(spark, small_dir):
    batches = Q.distinct_deliveries(Q.deliveries(spark, small_dir)).collect()
    batches.sort(key=lambda b: (b.delivered_at, b.batch_id))
    latest, want = None, set()
    for b in batches:
        arrivals = [r.kinesis.approximate_arrival_ts for r in (b.records or []) if r.kinesis is not None]
        if latest is not None:
            mark = latest - dt.timedelta(hours=1)
            for i, r in enumerate(b.records or []):
                if r.kinesis is not None and r.kinesis.approximate_arrival_ts is not None \
                        and r.kinesis.approximate_arrival_ts < mark:
                    want.add((b.batch_id, i))
        present = [a for a in arrivals if a is not None]
        if present:
            latest = max(present) if latest is None else max(latest, max(present))
    got = {(r.batch_id, r.item_index) for r in Q.stream_late_records(spark, small_dir).collect()}
    assert got == want


def test_late_alerts_are_late_records(spark, mid_dir):
    late = {(r.batch_id, r.item_index): r for r in Q.stream_late_records(spark, mid_dir).collect()}
    alerts = {(r.batch_id, r.item_index): r.alert_type for r in Q.event_records_exactly_once_of(Q.deliveries(spark, mid_dir)).collect()}
    got = Q.stream_late_alerts(spark, mid_dir).collect()
    assert {(r.batch_id, r.item_index) for r in got} == {k for k in late if alerts[k]}
    for r in got:
        assert r.watermark == late[r.batch_id, r.item_index].watermark
        start = r.arrival_ts.replace(minute=0, second=0, microsecond=0)
        assert (r.window_start, r.dropped) == (start, start + dt.timedelta(hours=1) <= r.watermark)
    assert {r.dropped for r in got} == {True, False}
