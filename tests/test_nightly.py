"""The nightly load: any catalog types, files that land between runs, and repeated runs."""

import pytest
from pyspark.sql import functions as F

from aeroflow import schemas as S
from aeroflow.operators import cleaning as C
from aeroflow.plans import nightly
from aeroflow.session import fresh_dir
from aeroflow.sources import tables


@pytest.fixture
def names(request):
    return [f"{kind}_{abs(hash(request.node.name))}" for kind in ("raw", "processed")]


def land(rows, path):
    """Land rows as CSV files with the original header."""
    (rows.select(*[F.col(c).alias(h) for c, h in zip(S.RAW_COLUMNS, S.RAW_HEADER)]).write.mode("append")
     .option("header", True).option("quoteAll", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def keys(df):
    return sorted(map(str, df.select(*S.FLIGHT_KEY).collect()))


def test_files_that_land_between_runs_are_loaded(spark, small_dir, names):
    raw = spark.read.parquet(f"{small_dir}/flight_records.parquet")
    landing, out = fresh_dir(spark, "nightly-raw"), fresh_dir(spark, "nightly-out")
    # At first all distances are whole numbers, so the catalog types them; later ones have a fraction.
    first = raw.filter("landed_at < '2008-02-01'").withColumn("distance", F.regexp_extract("distance", r"^\d+", 0))
    land(first, landing)
    assert dict(tables.register_raw_table(spark, "nightly", names[0], landing).dtypes)["Distance"] == "int"
    run = lambda: nightly.run_nightly_load(spark, "nightly", names[0], out, "nightly", names[1])
    cleaned = lambda rows: C.clean_flights(rows.select(*S.RAW_COLUMNS))
    assert keys(run()) == keys(run()) == keys(cleaned(first))
    later = raw.filter("landed_at >= '2008-02-01'").withColumn("distance", F.concat(F.regexp_extract("distance", r"^\d+", 0), F.lit(".5")))
    land(later, landing)
    got = run()
    assert keys(got) == keys(cleaned(first.union(later)))
    # Every row is one of the cleaned rows of its flight.
    kept = C.finish_flights(C.typed_flights(first.union(later)).transform(C.filter_clean_flights))
    assert got.exceptAll(kept.select(*S.PROCESSED_COLUMNS)).isEmpty()


def test_typed_columns_of_a_parquet_table(spark, odd_dir, names):
    raw = spark.read.parquet(f"{odd_dir}/flight_records.parquet").select(*S.RAW_COLUMNS)
    path = fresh_dir(spark, "nightly-typed")
    typed = raw.withColumns({"distance": F.col("distance").try_cast("double") * 1e6, "month": F.col("month").try_cast("int")})
    typed.write.mode("overwrite").parquet(path)
    spark.sql("CREATE DATABASE IF NOT EXISTS nightly")
    spark.catalog.createTable(f"nightly.{names[0]}", path=path, source="parquet")
    got = nightly.run_nightly_load(spark, "nightly", names[0], fresh_dir(spark, "nightly-out"), "nightly", names[1])
    as_text = typed.withColumns({"distance": F.col("distance").cast("decimal(38, 0)").cast("string"), "month": F.col("month").cast("string")})
    assert keys(got) == keys(C.clean_flights(as_text)) and got.count() > 0
