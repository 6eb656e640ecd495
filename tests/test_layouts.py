"""JSON payloads read by nested layouts, and wildcard trigger rules without a broadcast."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from runlens.operators.outbox import decode_layout
from runlens.plans import outbox, rules
from tests.helpers import assert_same, scale_dir

LAYOUT = ("id INT, at TIMESTAMP, day DATE, ratio DOUBLE, tags MAP<STRING, INT>, "
          "steps ARRAY<STRUCT<name: STRING, tries: ARRAY<BIGINT>>>")

# Payloads made up for the test: what each should give, a reason or the decoded fields.
PAYLOADS = {
    '{"id": 7, "at": "2024-01-02T03:04:05Z", "day": "2024-01-02", "ratio": 1, "tags": {"a": 1, "b": null},'
    ' "steps": [{"name": "x", "tries": [1, null]}, null, {}], "extra": {"id": "text"}}':
        (7, dt.datetime(2024, 1, 2, 3, 4, 5), dt.date(2024, 1, 2), 1.0, {"a": 1, "b": None},
         [("x", [1, None]), None, (None, None)]),
    '{}': (None,) * 6,
    '{"id": null, "steps": [], "tags": {}}': (None, None, None, None, {}, []),
    '{"ID": "other name"}': (None,) * 6,
    '{"id": 2147483648}': "type",
    '{"id": "7"}': "type",
    '{"at": "yesterday"}': "type",
    '{"ratio": "0.5"}': "type",
    '{"tags": {"a": "1"}}': "type",
    '{"steps": {"name": "x"}}': "type",
    '{"steps": [{"name": "x", "tries": [1, "2"]}]}': "type",
    '{"id": 7': "malformed",
    '{"id": 7} {}': "malformed",
    '[1]': "malformed",
    'null': "malformed",
    '': "malformed",
    None: "malformed",
}


def test_payloads_are_read_by_any_nested_layout(spark):
    rows = spark.createDataFrame([(i, "request", p) for i, p in enumerate(PAYLOADS)],
                                 "id BIGINT, channel STRING, payload STRING")
    decoded = decode_layout(rows, LAYOUT)
    assert decoded.schema["message"].dataType.simpleString() == (
        "struct<id:int,at:timestamp,day:date,ratio:double,tags:map<string,int>,"
        "steps:array<struct<name:string,tries:array<bigint>>>>")
    found = {r.payload: r for r in decoded.withColumn(
        "message", F.col("message").withField("at", F.date_format("message.at", "yyyy-MM-dd HH:mm:ss"))).collect()}
    for payload, expected in PAYLOADS.items():
        row = found[payload]
        if isinstance(expected, str):
            assert (row.ok, row.reason, row.message) == (False, expected, None), payload
        else:
            at = expected[1] and str(expected[1])
            assert row.ok and row.reason is None and tuple(row.message) == (expected[0], at, *expected[2:]), payload


def test_a_type_without_json_form_is_refused(spark):
    with pytest.raises(ValueError, match="binary"):
        decode_layout(spark.createDataFrame([], "id BIGINT, channel STRING, payload STRING"), "x BINARY")


def test_unreadable_requests_are_set_aside_once(spark):
    out = tempfile.mkdtemp(prefix="requests-")
    for _ in range(2):
        decoded = outbox.decode_requests(spark, scale_dir("odd"), "unified_job_id BIGINT", out_dir=out)
    aside = spark.read.parquet(f"{out}/quarantine")
    bad = decoded.filter("NOT ok").count()
    assert bad > 0 and aside.count() == bad
    assert aside.join(decoded.filter("ok"), "id").isEmpty()


def test_trigger_rules_too_many_to_broadcast(spark, sf001):
    settings = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in settings:
        spark.conf.set(name, "-1")
    try:
        matches = rules.match_triggers(spark, sf001)
        assert_same(matches, rules.MATCH_TRIGGERS_SQL, sf001)
        assert "Broadcast" not in matches._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)
