import datetime as dt

import pytest
from pyspark.sql import functions as F

from aeroflow import schemas as S
from aeroflow.operators import cleaning as C
from aeroflow.plans import batch as B
from aeroflow.sources import tables


def rows(df, cols=S.PROCESSED_COLUMNS):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_dynamic_overwrite_keeps_other_months(spark, tmp_path):
    path = str(tmp_path / "t")
    a = spark.createDataFrame([(2008, 1, 1), (2008, 2, 2)], "year int, month int, v int")
    tables.write_partitioned(a, path)
    tables.write_partitioned(spark.createDataFrame([(2008, 1, 9)], "year int, month int, v int"), path)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("year", "month", "v").collect())
    assert got == [(2008, 1, 9), (2008, 2, 2)]


def test_clean_job_reruns_to_same_table(spark, small_dir, tmp_path):
    raw = B.raw_flights(spark, small_dir)
    path = str(tmp_path / "p")
    first = rows(B.run_clean_flights(spark, raw, path, table="t_rerun"))
    second = rows(B.run_clean_flights(spark, raw, path, table="t_rerun"))
    assert first == second == rows(B.processed_flights(raw))


def test_clean_plan_has_one_exchange_and_no_python(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/flight_records.parquet")
    plan = B.processed_flights(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_keys_unique_and_partitioning_independent(spark, small_dir):
    raw = B.raw_flights(spark, small_dir)
    u = B.processed_flights(raw)
    assert u.count() == u.select(*S.FLIGHT_KEY).distinct().count()
    assert rows(u) == rows(B.processed_flights(raw.repartition(7)))


def upsert(spark, raw, path, **how):
    B.write_landing_log(raw, f"{path}/log")
    return B.run_upsert(spark, f"{path}/log", f"{path}/table", **how)


def test_upsert_day_by_day_equals_one_shot(spark, small_dir, tmp_path):
    raw = B.raw_flights(spark, small_dir)
    path = str(tmp_path / "u")
    days = raw.select(B.landing_day().alias("d")).distinct().orderBy("d").collect()
    early = raw.filter(B.landing_day() <= F.lit(days[5].d))
    assert rows(upsert(spark, early, path)) == rows(B.processed_flights(early))  # six merges
    stored = upsert(spark, raw, path, one_by_one=2)
    assert rows(stored) == rows(B.processed_flights(raw))
    B.merge_landing(spark, raw.filter(F.col("landed_at") >= F.lit("2008-09-01").cast("timestamp")), f"{path}/table")
    assert rows(B.current_flights(spark, f"{path}/table")) == rows(B.processed_flights(raw))


def test_a_merge_that_stops_loses_nothing(spark, small_dir, tmp_path, monkeypatch):
    raw = B.raw_flights(spark, small_dir)
    early, path = raw.filter("landed_at < '2008-06-01'"), str(tmp_path / "u")
    before = rows(upsert(spark, early, path, one_by_one=0))
    write = tables.write_partitioned

    def stop(df, folder, **by):
        """Write a part of the rows, then fail, as a lost driver would."""
        write(df.limit(50), folder, **by)
        raise RuntimeError("stopped")

    B.write_landing_log(raw, f"{path}/log")
    monkeypatch.setattr(tables, "write_partitioned", stop)
    with pytest.raises(RuntimeError):
        B.run_upsert(spark, f"{path}/log", f"{path}/table", one_by_one=0)
    monkeypatch.setattr(tables, "write_partitioned", write)
    assert rows(B.current_flights(spark, f"{path}/table")) == before
    assert rows(B.run_upsert(spark, f"{path}/log", f"{path}/table", one_by_one=0)) == rows(B.processed_flights(raw))


def test_incremental_law_and_restart(spark, small_dir, tmp_path):
    raw = B.raw_flights(spark, small_dir)
    out, ledger = str(tmp_path / "inc"), str(tmp_path / "ledger")
    table = B.run_incremental(spark, raw, out, ledger, group="month")
    want = rows(C.clean_flights(raw, keys=B.INCREMENTAL_KEY))
    assert rows(table) == want
    B.run_incremental(spark, raw, out, ledger, group="month")
    assert rows(spark.read.parquet(out)) == want
    days = spark.read.parquet(ledger)
    assert days.count() == days.distinct().count() == raw.select(B.landing_day()).distinct().count()


def test_incremental_runs_share_one_reading_of_the_text_columns(spark, small_dir, tmp_path, monkeypatch):
    raw, read = B.raw_flights(spark, small_dir), []
    typed = C.typed_flights
    monkeypatch.setattr(C, "typed_flights", lambda df: read.append(1) or typed(df))
    table = B.run_incremental(spark, raw, str(tmp_path / "inc"), str(tmp_path / "ledger"), group="year")
    assert len(read) == 1 and table.count() > 0


def test_landing_day_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2008, 1, 2, 1, 30, tzinfo=dt.timezone.utc),)], "landed_at timestamp")
        assert df.select(B.landing_day()).first()[0] == dt.date(2008, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rejects_have_a_reason(spark, small_dir):
    rej = B.flight_rejects(spark, small_dir)
    assert rej.filter(~(F.col("bad_distance") | F.col("early_arrival") | F.col("early_departure"))).count() == 0
    raw = B.raw_flights(spark, small_dir)
    kept = C.typed_flights(raw).transform(C.filter_clean_flights).count()
    assert rej.count() + kept == raw.count()


def test_copy_round_trip(spark, small_dir):
    got = B.copy_raw_to_parquet(spark, small_dir)
    assert rows(got, S.RAW_COLUMNS) == rows(B.raw_flights(spark, small_dir), S.RAW_COLUMNS)


def test_registered_partitions_sum_to_rows(spark, small_dir):
    parts = B.register_processed_table(spark, small_dir)
    assert parts.agg(F.sum("flights")).first()[0] == B.processed_flights(B.raw_flights(spark, small_dir)).count()
