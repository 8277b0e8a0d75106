import datetime as dt

import pytest
from pyspark.sql import Row

from aeroflow import schemas as S
from aeroflow.operators import cleaning as C
from aeroflow.plans import batch
from tests.conftest import assert_same_rows, duck


def raw_row(**over):
    """A made-up raw flight row (text columns) with optional overrides."""
    base = {c: None for c in S.RAW_COLUMNS}
    base.update(year="2008", month="1", dayofmonth="3", dayofweek="4", crsdeptime="1955",
                uniquecarrier="WN", flightnum="335", origin="IAD", dest="TPA", depdelay="8",
                arrdelay="16", distance="810", cancelled="0", diverted="0", tailnum="N1")
    base.update(over)
    return base


def clean(spark, rows):
    df = spark.createDataFrame([Row(**r) for r in rows], S.RAW_SCHEMA)
    return C.clean_flights(df).collect()


def test_base_row(spark):
    (r,) = clean(spark, [raw_row()])
    assert r.dep_scheduled_ts == dt.datetime(2008, 1, 3, 19, 55)
    assert r.isdelayed is True and r.totaldelay == 24


@pytest.mark.parametrize("text,expected", [("12.0", 12), ("12.9", 12), ("NA", None), (" 7 ", 7),
                                           ("-0.5", 0), (".5", 0), ("99999999999", None), ("1e3", None)])
def test_lenient_int(spark, text, expected):
    (r,) = clean(spark, [raw_row(airtime=text)])
    assert r.airtime == expected


@pytest.mark.parametrize("text,expected", [("2", True), ("0", False), ("-1", False), (None, None), ("1.0", True)])
def test_flags(spark, text, expected):
    (r,) = clean(spark, [raw_row(cancelled=text)])
    assert r.cancelled is expected


def test_codes_and_tail(spark):
    (r,) = clean(spark, [raw_row(origin=" iad ", tailnum=" n1 ")])
    assert r.origin == "IAD" and r.tailnum == " n1 "


def test_missing_delays_kept_as_zero(spark):
    (r,) = clean(spark, [raw_row(arrdelay=None, depdelay="NA", cancelled="1")])
    assert (r.arrdelay, r.depdelay, r.isdelayed) == (0, 0, False)


def test_impossible_date(spark):
    (r,) = clean(spark, [raw_row(month="2", dayofmonth="30")])
    assert r.flightdate is None and r.dep_scheduled_ts is None


@pytest.mark.parametrize("text,expected", [("5", dt.time(0, 5)), ("2400", None), ("1275", None),
                                           ("12345", dt.time(12, 34)), (None, None)])
def test_scheduled_departure(spark, text, expected):
    (r,) = clean(spark, [raw_row(crsdeptime=text)])
    got = r.dep_scheduled_ts.time() if r.dep_scheduled_ts else None
    assert got == expected


@pytest.mark.parametrize("over", [{"distance": "0"}, {"distance": None}, {"arrdelay": "-1"}, {"depdelay": "-1"}])
def test_filter_drops(spark, over):
    assert clean(spark, [raw_row(**over)]) == []


def test_filter_before_dedupe(spark):
    rows = clean(spark, [raw_row(), raw_row(arrdelay="-1", uniquecarrier="AA")])
    assert len(rows) == 1 and rows[0].uniquecarrier == "WN"


def test_threshold_is_strict(spark):
    (r,) = clean(spark, [raw_row(arrdelay="15")])
    assert r.isdelayed is False


def test_latest_landing_wins(spark):
    old = dict(raw_row(), landed_file="a", line_no=1, landed_at=dt.datetime(2008, 1, 4))
    new = dict(raw_row(arrdelay="40", uniquecarrier="AA"), landed_file="b", line_no=9,
               landed_at=dt.datetime(2008, 2, 4))
    df = spark.createDataFrame([Row(**old), Row(**new)], S.RAW_RECORD_SCHEMA)
    (r,) = C.clean_flights(df).collect()
    assert (r.uniquecarrier, r.arrdelay) == ("AA", 40)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb_sql(spark, which, request):
    data_dir = request.getfixturevalue(which)
    got = batch.processed_flights(batch.raw_flights(spark, data_dir))
    assert_same_rows(got, duck(data_dir, batch.PROCESSED_FLIGHTS_SQL))
