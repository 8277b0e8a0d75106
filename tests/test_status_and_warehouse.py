"""One status per flight, and a warehouse that keeps its keys."""

import pytest
from pyspark.sql import functions as F

from aeroflow import schemas as S
from aeroflow.plans import batch, consumer, status, warehouse
from aeroflow.session import fresh_dir

LOWEST = ""


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_status_takes_the_batch_table_then_the_latest_event(spark, request, folder):
    folder = request.getfixturevalue(folder)
    key = lambda r: tuple(r[k] for k in S.FLIGHT_KEY)
    stored = {key(r): r for r in batch.processed_flights(batch.raw_flights(spark, folder)).collect()}
    records = consumer.exactly_once_records(consumer.deliveries(spark, folder))
    latest = {}
    for r in consumer.typed_events_of(records, dedupe=False, keep=("batch_id", "item_index")).collect():
        place = (str(r.arrival_ts or LOWEST), r.batch_id, r.item_index)
        if key(r) not in latest or place > latest[key(r)][0]:
            latest[key(r)] = (place, r)
    want = {}
    for k in stored.keys() | latest.keys():
        event = latest[k][1] if k in latest else None
        row = stored.get(k, event)
        cancelled = row.cancelled if k in stored or row.cancelled is None else row.cancelled > 0
        want[k] = ("batch" if k in stored else "stream", row.uniquecarrier, row.depdelay, row.arrdelay, cancelled,
                   event and event.arrival_ts, event and event.arrdelay)
    got = status.current_flight_status(spark, folder).collect()
    assert {key(r): tuple(r)[4:] for r in got} == want and len(got) == len(want)
    assert {r.source for r in got} == {"batch", "stream"}


def keys_of(spark, path):
    return {name: {r.code: r.key for r in spark.read.parquet(f"{path}/{name}").collect()} for name in ("carrier", "airport", "aircraft")}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_later_loads_keep_keys(spark, request, folder):
    folder = request.getfixturevalue(folder)
    carriers, airports = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("carriers", "airports"))
    raw, path = batch.raw_flights(spark, folder), fresh_dir(spark, "warehouse-test")
    early = batch.processed_flights(raw.filter("landed_at < '2008-01-01'"))
    warehouse.load_flights(spark, early, carriers.limit(3), airports.limit(3), path)
    before = keys_of(spark, path)
    u = batch.processed_flights(raw).cache()
    for _ in range(2):  # the second load changes nothing
        warehouse.load_flights(spark, u, carriers, airports, path)
        after = keys_of(spark, path)
        for name, keys in after.items():
            assert before[name].items() <= keys.items()
            assert len(set(keys.values())) == len(keys) == spark.read.parquet(f"{path}/{name}").count() and min(keys.values()) > 0
    assert len(after["aircraft"]) > len(before["aircraft"])
    got = warehouse.named_flights(spark, carriers, airports, path).cache()
    columns = ["flightdate", "flightnum", "origin", "dest", "uniquecarrier", "tailnum", "depdelay", "arrdelay", "isdelayed"]
    assert got.select(*columns).exceptAll(u.select(*columns)).isEmpty() and got.count() == u.count()
    for key, (text, _) in warehouse.KEYS.items():
        assert got.filter((F.col(key) == 0) != F.col(text).isNull()).isEmpty()
    names = {r.iata: r.airport for r in airports.collect()}
    assert all(r.dest_name == names.get(r.dest) for r in got.select("dest", "dest_name").distinct().collect())
    facts = spark.read.parquet(f"{path}/flights")
    assert not {text for text, _ in warehouse.KEYS.values()} & set(facts.columns)
