"""Late deliveries, second merges and other input that arrives in more than one piece."""

import base64
import datetime as dt

import pytest
from pyspark.sql import functions as F

from aeroflow import schemas as S
from aeroflow.operators import validation
from aeroflow.plans import batch, rotations
from aeroflow.session import fresh_dir, read_table
from aeroflow.sources import tables


def test_second_upsert_keeps_stored_rows(spark, small_dir):
    raw = read_table(spark, small_dir, "flight_records").filter("landed_at < '2007-04-01'")
    first, second = raw.filter("landed_at < '2007-03-01'"), raw.filter("landed_at >= '2007-03-01'")
    path = fresh_dir(spark, "second-upsert") + "/table"
    batch.merge_landing(spark, first, path)
    batch.merge_landing(spark, second, path)
    got = batch.current_flights(spark, path).select(*S.FLIGHT_KEY)
    expected = batch.processed_flights(raw).select(*S.FLIGHT_KEY)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_landing_again_without_a_date_replaces_the_stored_row(spark, small_dir):
    # Made up for the test: months that don't exist.
    raw = read_table(spark, small_dir, "flight_records")
    values = {"month": F.lit("13"), "distance": F.lit("100"), "arrdelay": F.lit("5"), "depdelay": F.lit("5")}
    one = spark.createDataFrame([raw.first()], raw.schema).withColumns(values)
    path = fresh_dir(spark, "no-date-upsert") + "/table"
    batch.merge_landing(spark, one, path)
    later = one.withColumn("month", F.lit("14")).withColumn("landed_at", F.expr("landed_at + INTERVAL 1 DAY"))
    batch.merge_landing(spark, later, path)
    assert [r["month"] for r in batch.current_flights(spark, path).collect()] == [14]


def test_turnaround_gap_ignores_the_session_time_zone(spark, small_dir):
    gaps = lambda: rotations.tail_turnarounds(spark, small_dir).agg(F.sum("gap_minutes"), F.count("gap_minutes")).first()
    expected = gaps()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert gaps() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_table_name_of_another_folder_is_refused(spark):
    one, two = (fresh_dir(spark, "named") + "/t" for _ in range(2))
    for path in (one, two):
        tables.write_partitioned(spark.createDataFrame([(1, 2007, 1)], "x int, year int, month int"), path)
    name = "t" + one.rsplit("-", 1)[-1].split("/")[0]
    assert tables.register_processed_table(spark, "named", name, one).count() == 1
    assert tables.register_processed_table(spark, "named", name, one).count() == 1
    with pytest.raises(ValueError):
        tables.register_processed_table(spark, "named", name, two)


def test_last_value_of_a_repeated_key_counts(spark):
    # Made up for the test.
    data = base64.b64encode(b'{"origin": "AAA", "origin": "BBB"}').decode()
    row = validation.decode_events(spark.createDataFrame([(data,)], "data string")).select(
        "kind", F.try_variant_get("payload", "$.origin", "string").alias("origin")).first()
    assert tuple(row) == ("OBJECT", "BBB")
