"""Rules that only unusual rows show, on small tables built here."""

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from runlens.functions import json as J
from runlens.functions.time import iso_timestamp
from runlens.operators import graphs
from runlens.plans import rules
from runlens.sources.tables import SCHEMAS
from tests.helpers import scale_dir
from tests.test_operators import _nodes


def test_json_text_must_be_one_whole_value(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1,"a":2}', '{"a":1} x', '{"a":1}] x', '{"a":1}} x', '{"a":1},{"b":1}',
             '{"a":1},"b":2', "[1]", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.ok for r in rows.select("i", J.is_object(J.parse(F.col("t"))).alias("ok")).orderBy("i").collect()]
    assert got == [True, True, True] + [False] * 8


def test_times_without_zone_are_utc_and_need_a_date(spark):
    texts = ["2024-01-02T03:04:05Z", "2024-01-02T03:04:05.5", "2024-01-02 03:04:05+01:00", "2024-01-02", "12:30:00", "now"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = [r.u for r in rows.select("i", F.unix_micros(iso_timestamp(F.col("t"))).alias("u")).orderBy("i").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    start = 1_704_164_645_000_000
    assert got == [start, start + 500_000, start - 3_600_000_000, 1_704_153_600_000_000, None, None]


def test_long_chains_settle_without_a_named_limit(spark):
    chain = [(1, f"n{i}", "job", "failed" if i == 0 else "pending", 10, [(f"n{i + 1}", "success")]) for i in range(30)]
    nodes = _nodes(spark, chain)
    assert graphs.settling_rounds(nodes) == 32
    impact = {r.node_key: r.reachable for r in graphs.downstream_impact(nodes).collect()}
    assert impact == {"n0": 29}


def test_a_workflow_without_nodes_reports_success(spark):
    workflows = spark.createDataFrame([
        (7, 1, "empty", "running", None, None, True, datetime(2024, 1, 1), None)],
        SCHEMAS["workflow_jobs"])
    nodes = _nodes(spark, [(1, "a", "job", "successful", 10, [])])
    jobs = spark.createDataFrame([], SCHEMAS["unified_jobs"])
    advanced = graphs.advance(workflows, nodes, jobs)
    events = graphs.lifecycle_events(advanced, workflows).collect()
    assert [(e.workflow_job_id, e.event) for e in events] == [(7, "success")]


def test_a_replayed_batch_launches_nothing_twice(spark):
    out = tempfile.mkdtemp(prefix="replay-")
    matches = rules.match_triggers(spark, scale_dir("odd"))
    for _ in range(2):
        rules.record_fires(matches, f"{out}/fires", f"{out}/requests", batch_id="epoch-0")
    requests = spark.read.json(f"{out}/requests")
    assert requests.count() == matches.filter(F.col("target_kind") != "none").count() > 0
