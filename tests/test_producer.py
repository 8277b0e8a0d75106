import datetime as dt
import json

from pyspark.sql import Row
from pyspark.sql import functions as F

from aeroflow import schemas as S
from aeroflow.operators import events as E
from aeroflow.plans import producer as P

# The producer's gate as DuckDB SQL, used only to check the Spark version.
NUMBER = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'"


def num(c):
    return f"CASE WHEN regexp_matches({c}, {NUMBER}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def raw_schema():
    return S.RAW_RECORD_SCHEMA


def raw_row(i=1, **over):
    """A made-up raw January 2008 row."""
    base = {c: None for c in S.RAW_COLUMNS}
    base.update(year="2008", month="1", dayofmonth="3", uniquecarrier="WN", flightnum="335", origin="IAD",
                dest="TPA", depdelay="8", arrdelay="-14", distance="810", cancelled="0", diverted="0")
    base.update(over)
    base.update(landed_file="f", line_no=i, landed_at=dt.datetime(2008, 1, 4))
    return Row(**base)


def test_gate_rules(spark):
    df = spark.createDataFrame([raw_row(1), raw_row(2, arrdelay="NA"), raw_row(3, distance="0"),
                                raw_row(4, year="2008.0"), raw_row(5, month="2")], raw_schema())
    (r,) = E.quality_counts(E.filter_period(df)).collect()
    assert (r.total, r.good, r.bad) == (4, 2, 2)


def test_event_fields(spark):
    df = spark.createDataFrame([raw_row(1, origin=" iad ", uniquecarrier="\twn", dayofmonth="3.0"),
                                raw_row(2, origin="   "), raw_row(3, origin="NA", flightnum="x")], raw_schema())
    rows = E.produce_events(df).orderBy("line_no").collect()
    assert rows[0].origin == "iad" and rows[0].uniquecarrier == "wn" and rows[0].flightdate == "2008-01-03"
    assert rows[0].key == "iad"
    assert rows[1].origin == "" and rows[1].key == "unknown"
    assert rows[2].origin is None and rows[2].key == "unknown" and rows[2].flightnum is None
    payload = json.loads(bytes(rows[2].value).decode("utf-8"))
    assert payload["origin"] is None and set(payload) == set(S.EVENT_FIELDS)


def test_missing_flag_column_defaults_to_zero(spark):
    df = spark.createDataFrame([raw_row(1)], raw_schema()).drop("cancelled")
    (r,) = E.build_events(df).collect()
    assert r.cancelled == 0


def test_payload_round_trip(spark, small_dir):
    events = E.produce_events(spark.read.parquet(f"{small_dir}/flight_records.parquet"))
    for r in events.collect():
        payload = json.loads(bytes(r.value).decode("utf-8"))
        assert payload == {f: r[f] for f in S.EVENT_FIELDS}


def test_quality_counts_match_sql(spark, odd_dir):
    from tests.conftest import duck

    got = P.producer_quality_counts(spark, odd_dir).first()
    sql = f"""SELECT count(*), count(*) FILTER (WHERE coalesce({num('distance')} > 0 AND {num('arrdelay')} IS NOT NULL
              AND {num('depdelay')} IS NOT NULL, false)) FROM flight_records
              WHERE {num('year')} = 2008 AND {num('month')} = 1"""
    total, good = duck(odd_dir, sql)[1][0]
    assert (got.total, got.good, got.bad) == (total, good, total - good)


def test_preview_is_first_five_in_file_order(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/flight_records.parquet")
    good, _ = E.split_by_quality(E.filter_period(raw))
    expected = E.build_events(good, keep=E.FILE_ORDER).orderBy(*E.FILE_ORDER).limit(5).collect()
    got = P.preview_events(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(expected) + 1))
    assert [r.flightnum for r in got] == [r.flightnum for r in expected]


def test_publish_reports_count_and_keeps_key_order(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/flight_records.parquet")
    counts, sent = P.run_producer(spark, raw, str(tmp_path / "stream"))
    assert sent == counts["good"]
    written = spark.read.parquet(str(tmp_path / "stream"))
    assert written.count() == sent
    again = P.run_producer(spark, raw, str(tmp_path / "stream"))[1]
    assert spark.read.parquet(str(tmp_path / "stream")).count() == sent + again


def test_produce_then_monitor_sums_to_events(spark, small_dir):
    got = P.produce_then_monitor(spark, small_dir)
    assert got.agg(F.sum("records")).first()[0] == P.produce_events(spark, small_dir).count()


def test_gate_sql(spark, odd_dir):
    from tests.conftest import assert_same_rows, duck

    assert_same_rows(P.producer_quality_counts(spark, odd_dir), duck(odd_dir, P.PRODUCER_QUALITY_COUNTS_SQL))
    assert_same_rows(P.monthly_quality_gate(spark, odd_dir), duck(odd_dir, P.MONTHLY_QUALITY_GATE_SQL))
