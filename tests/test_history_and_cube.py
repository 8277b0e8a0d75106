"""Version history and delay cube against DuckDB and their own laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aeroflow import schemas as S
from aeroflow.plans import batch, cube, history
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_versions_equal_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(history.flight_version_history(spark, folder), duck(folder, history.FLIGHT_VERSION_HISTORY_SQL))


def test_versions_at_a_moment_are_the_processed_table_of_then(spark, small_dir):
    raw = batch.raw_flights(spark, small_dir)
    versions = history.flight_versions(raw).cache()
    columns = [*S.FLIGHT_KEY, *history.TRACKED]
    for moment in (dt.datetime(2007, 9, 1), dt.datetime(2008, 6, 15, 12), dt.datetime(2030, 1, 1)):
        then = batch.processed_flights(raw.filter(F.col("landed_at") <= F.lit(moment))).select(*columns)
        known = history.versions_at(versions, moment).select(*columns)
        assert known.exceptAll(then).isEmpty() and then.exceptAll(known).isEmpty()
    assert versions.filter("version > 1").count() > 0


def test_values_that_return_make_a_new_version(spark, small_dir):
    # Made up for the test: one flight that lands four times, with a delay of 5, 9, 9 and 5 minutes.
    raw = spark.read.parquet(f"{small_dir}/flight_records.parquet")
    row = spark.createDataFrame([raw.first()], raw.schema).withColumns({"distance": F.lit("100"), "depdelay": F.lit("0")})
    landings = [row.withColumns({"arrdelay": F.lit(d), "landed_at": F.lit(dt.datetime(2009, 1, day))})
                for day, d in ((1, "5"), (2, "9"), (3, "9"), (4, "5"))]
    rows = history.flight_versions(landings[0].union(landings[1]).union(landings[2]).union(landings[3])).orderBy("version").collect()
    assert [(r.version, r.arrdelay, r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows] == [
        (1, 5, 1, 2), (2, 9, 2, 4), (3, 5, 4, None)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_cube_equals_sql_and_levels_add_up(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = cube.stored_delay_cube(spark, folder).cache()
    assert_same_rows(got, duck(folder, cube.STORED_DELAY_CUBE_SQL))
    sums = got.groupBy(*cube.DIMENSIONS).agg(F.sum("flights"), F.sum("delayed"), F.sum("delay_minutes")).collect()
    assert len(sums) == 8 and len({tuple(r)[3:] for r in sums}) == 1
