import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from aeroflow import schemas as S
from aeroflow.functions import payloads as P
from aeroflow.operators import alerts as A
from aeroflow.operators import validation as V
from aeroflow.plans import consumer as Q

# A made-up flight event used as the base of every case below.
BASE = {"flightdate": "2008-01-03", "uniquecarrier": "WN", "flightnum": 335, "origin": "IAD", "dest": "TPA",
        "depdelay": 8.0, "arrdelay": 16.0, "distance": 810.0, "cancelled": 0, "diverted": 0}

PATCHES = [
    ({}, "processed", None),
    ({"depdelay": 60, "arrdelay": 90}, "processed", "SEVERE_DEPARTURE_DELAY"),
    ({"depdelay": 59.9, "arrdelay": 60}, "processed", "SEVERE_ARRIVAL_DELAY"),
    ({"depdelay": 30, "arrdelay": 30}, "processed", "PERSISTENT_ROUTE_DELAY"),
    ({"depdelay": 29.9, "arrdelay": 59}, "processed", None),
    ({"depdelay": -60, "arrdelay": 1440}, "processed", "SEVERE_ARRIVAL_DELAY"),
    ({"depdelay": " 75 "}, "processed", "SEVERE_DEPARTURE_DELAY"),
    ({"depdelay": 75, "cancelled": 1}, "processed", "SEVERE_DEPARTURE_DELAY"),
    ({"depdelay": 0, "flightnum": 0}, "processed", None),
    ({"origin": " ", "flightdate": "soon"}, "processed", None),
    ({"distance": True}, "processed", None),
    ({"distance": "NaN"}, "processed", None),
    ({"depdelay": "NaN"}, "bad_dq", None),
    ({"depdelay": -60.1}, "bad_dq", None),
    ({"arrdelay": 1440.1}, "bad_dq", None),
    ({"distance": 0}, "bad_dq", None),
    ({"distance": "far"}, "bad_dq", None),
    ({"distance": [1]}, "bad_dq", None),
    ({"origin": ""}, "bad_dq", None),
    ({"dest": None}, "bad_dq", None),
]

TEXTS = [
    ("{}", "bad_dq"), ("[]", "bad_dq"), ('[{"flightdate":1}]', "bad_dq"), ('"hello"', "bad_dq"),
    ('["flightdate"]', "failed"), ('"a flightdate"', "failed"), ("5", "failed"), ("null", "failed"),
    ("true", "failed"), ('{"a":', "failed"), ("{'a':1}", "failed"), ('{"a":1} x', "failed"),
    ('{"a":1},{"a":2}', "failed"), ('{"a":1}]', "failed"),
]

B64 = [("/w==", "failed"), ("a", "failed")]


def b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def delivery(batch_id, datas):
    items = [{"kinesis": None} if d is None else
             {"kinesis": {"data": d, "partition_key": "IAD", "sequence_number": f"{batch_id}-{i}",
                          "approximate_arrival_ts": dt.datetime(2009, 1, 5, 0, i)}}
             for i, d in enumerate(datas)]
    return (batch_id, "shard-0", dt.datetime(2009, 1, 5, 1, batch_id), items)


def judge(spark, datas):
    df = spark.createDataFrame([delivery(1, datas)], S.EVENT_BATCH_SCHEMA)
    return [(r.outcome, r.alert_type) for r in Q.monitor_events_of(df).orderBy("item_index").collect()]


def test_patch_cases(spark):
    datas = [b64(json.dumps({**BASE, **patch})) for patch, _, _ in PATCHES]
    assert judge(spark, datas) == [(o, a) for _, o, a in PATCHES]


def test_text_cases(spark):
    assert judge(spark, [b64(t) for t, _ in TEXTS]) == [(o, None) for _, o in TEXTS]


def test_base64_cases(spark):
    assert judge(spark, [d for d, _ in B64] + [None]) == [(o, None) for _, o in B64] + [("failed", None)]


def test_alert_fields_and_message(spark):
    event = {**BASE, "depdelay": " 75 "}
    df = spark.createDataFrame([delivery(1, [b64(json.dumps(event))])], S.EVENT_BATCH_SCHEMA)
    (a,) = Q.delay_alerts_of(df).collect()
    assert a.message == "SEVERE_DEPARTURE_DELAY for WN 335 IAD->TPA"
    assert (a.flightnum, a.depdelay, a.distance) == (335, 75.0, 810.0)
    assert a.generated_at_utc.endswith("Z")
    msgs = A.alert_messages(Q.delay_alerts_of(df)).collect()
    assert sorted(m.channel for m in msgs) == ["queue", "topic"]
    assert {m.subject for m in msgs} == {"Flight delay alert: SEVERE_DEPARTURE_DELAY", None}
    assert len({m.body for m in msgs}) == 1
    assert json.loads(msgs[0].body)["alert_type"] == "SEVERE_DEPARTURE_DELAY"
    assert len(A.alert_messages(Q.delay_alerts_of(df), topic=False).collect()) == 1


def test_quarantine_keeps_whole_value(spark):
    bad = {**BASE, "distance": 0, "remarks": "extra field"}
    df = spark.createDataFrame([delivery(1, [b64(json.dumps(bad))])], S.EVENT_BATCH_SCHEMA)
    (q,) = V.quarantine_lines(Q.judged_records(df)).collect()
    assert json.loads(q.value) == bad


def test_batch_counts(spark):
    good, bad = b64(json.dumps(BASE)), b64(json.dumps({**BASE, "distance": 0}))
    rows = [delivery(1, [good, bad, "a"]), delivery(1, [good, bad, "a"]), delivery(2, [])]
    df = spark.createDataFrame(rows, S.EVENT_BATCH_SCHEMA)
    got = sorted(tuple(r) for r in V.batch_counts(df).collect())
    assert got == [(1, 1, 1, 1), (1, 1, 1, 1), (2, 0, 0, 0)]


def test_counts_sum_to_items(spark, mid_dir):
    b = Q.deliveries(spark, mid_dir)
    items = b.selectExpr("sum(size(records)) AS n").first().n
    t = V.batch_counts(b).selectExpr("sum(processed + bad_dq + failed) AS n").first().n
    assert items == t
    assert Q.monitor_events_of(b).count() == items


def test_exactly_once_drops_redelivered_batches(spark, mid_dir):
    b = Q.deliveries(spark, mid_dir)
    once = Q.event_records_exactly_once_of(b)
    assert once.count() == Q.distinct_deliveries(b).selectExpr("sum(size(records))").first()[0]
    assert once.groupBy("batch_id", "item_index").count().filter("count > 1").count() == 0


def test_numbers_are_echoed_as_received(spark):
    # Made up for the test: a flight number with a fraction, and a repeated key.
    text = json.dumps(BASE | {"depdelay": 75.0}).replace("335", "335.0").replace('"origin": "IAD"', '"origin": "XXX", "origin": "IAD"')
    data = base64.b64encode(text.encode()).decode()
    judged = V.judge_records(spark.createDataFrame([(1, 0, data)], "batch_id long, item_index int, data string"))
    alert, audit = A.build_alerts(A.classify_alerts(judged)).first(), V.audit_events(judged).first()
    assert (alert.message, alert.flightnum) == ("SEVERE_DEPARTURE_DELAY for WN 335.0 IAD->TPA", 335)
    assert (audit.flightnum, audit.origin) == ("335.0", "IAD")


def test_payloads_are_decoded_once_and_keep_their_kind(spark):
    """Made-up payloads, some of them broken on purpose."""
    payloads = [b'{"a": 1}', b' {"a": 1}', b'\n{}', b"{}", b"{", b'{"a": 1} {', b"[{}]", b'"{"', b"1.5", b"true", b"null", b"", b"{\xff}", None]
    rows = spark.createDataFrame([(p and base64.b64encode(p).decode(),) for p in payloads], "data string")
    events = V.decode_events(rows)
    kinds = ["OBJECT"] * 4 + [None] * 2 + ["ARRAY", "STRING", "DECIMAL(2,1)", "BOOLEAN", "VOID"] + [None] * 3
    assert [r.kind for r in events.collect()] == kinds
    assert events.filter(~F.col("kind").eqNullSafe(P.json_kind(F.col("payload")))).count() == 0
    plan = V.decode_base64_payloads(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("unbase64(") == 1
