"""Ordered delivery in batches: sizes, order, counts and restarts."""

import pytest
from pyspark.sql import functions as F

from aeroflow.operators import events as E
from aeroflow.operators.ordering import number_rows
from aeroflow.plans import batch, producer
from aeroflow.session import fresh_dir
from aeroflow.streaming import delivery


@pytest.fixture(scope="module")
def month(spark, small_dir):
    return E.produce_events(batch.raw_flights(spark, small_dir)).cache()


def expected_batches(events, size=50):
    rows = sorted(events.collect(), key=lambda r: (r.landed_at, r.landed_file, r.line_no))
    return [[bytes(r.value) for r in rows[k:k + size]] for k in range(0, len(rows), size)]


def test_numbers_follow_the_order(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("x"), F.lit("y").alias("y")).repartition(7)
    got = number_rows(df, ["y", "x"]).orderBy("x").select("position").collect()
    assert [r[0] for r in got] == list(range(5000))


def test_batches_are_cut_in_file_order(month):
    got = {r.batch_no: [bytes(x.value) for x in r.records] for r in delivery.cut_batches(month, 5).collect()}
    assert [got[k] for k in range(len(got))] == expected_batches(month, 5)


def test_reports_and_restart(spark, month):
    folder, handed = fresh_dir(spark, "delivery-test"), []

    def consume(batches, fail_at=None):
        numbers = sorted(r[0] for r in batches.select("batch_no").collect())
        if fail_at in numbers:
            raise RuntimeError("stopped")  # on purpose: the step is not reported
        handed.extend(numbers)
        assert batches.agg(F.max(F.size("records"))).first()[0] <= 5
        return delivery.consume_batches(batches)

    with pytest.raises(RuntimeError):
        delivery.run_delivery(spark, month, folder, size=5, step=4, consume=lambda b: consume(b, fail_at=9))
    assert handed == list(range(8))
    reports = delivery.run_delivery(spark, month, folder, size=5, step=4, consume=consume)
    expected = expected_batches(month, 5)
    assert handed == list(range(len(expected)))  # in order, none twice
    got = {r.batch_no: r for r in reports.collect()}
    assert [got[k].records for k in range(len(got))] == [len(b) for b in expected]
    assert all(r.processed + r.bad_dq + r.failed == r.records for r in got.values())
    judged = producer.judge_events(month)
    assert sum(r.alerts for r in got.values()) == judged.filter("alert_type IS NOT NULL").count()
    assert sum(r.processed for r in got.values()) == judged.filter("outcome = 'processed'").count()


def test_no_events(spark, month):
    assert delivery.run_delivery(spark, month.limit(0), fresh_dir(spark, "no-delivery")).count() == 0
