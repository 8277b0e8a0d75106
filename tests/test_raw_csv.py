"""Landed CSV files whose headers differ."""

import pytest

from aeroflow import schemas as S
from aeroflow.session import fresh_dir
from aeroflow.sources import tables


def test_each_file_is_read_by_its_own_header(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/flight_records.parquet").select(*S.RAW_COLUMNS)
    path = fresh_dir(spark, "mixed headers")
    halves = raw.randomSplit([0.5, 0.5], seed=3)
    upper = [c.upper() for c in S.RAW_COLUMNS]
    for part in (halves[0].toDF(*upper), halves[1].selectExpr("'x,y' AS extra", *S.RAW_COLUMNS[::-1])):
        (part.write.mode("append").option("header", True).option("quoteAll", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
    got = tables.read_raw_csv(spark, path, with_landing=True, mixed_headers=True).cache()
    assert got.columns == [*S.RAW_COLUMNS, "landed_at", "landed_file"] and got.filter("landed_at IS NULL").isEmpty()
    rows = got.select(*S.RAW_COLUMNS)
    blank = raw.replace("", None)
    assert rows.exceptAll(blank).isEmpty() and blank.exceptAll(rows).isEmpty()


def test_missing_columns_are_named(spark):
    path = fresh_dir(spark, "short-header")
    spark.createDataFrame([("2008", "1")], "Year string, Month string").write.mode("append").option("header", True).csv(path)
    for mixed in (False, True):
        with pytest.raises(ValueError, match="distance"):
            tables.read_raw_csv(spark, path, mixed_headers=mixed)
