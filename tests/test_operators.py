"""Operators on small tables built here, with answers worked out by hand."""

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from runlens.operators import graphs, risk
from runlens.operators.calendars import next_occurrences
from runlens.sources.ledger import append_new
from runlens.sources.tables import SCHEMAS


def _nodes(spark, rows):
    """rows: (workflow, key, type, status, template, [(child, edge_type), ...])."""
    full = [(i + 1, wf, key, ntype, None, status, template, None, 0, "rejected", None, False, False, None,
             [(c, e) for c, e in edges]) for i, (wf, key, ntype, status, template, edges) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["workflow_job_nodes"])


def _statuses(df):
    return {(r.workflow_job_id, r.node_key): r.status for r in df.select(graphs.WF, "node_key", "status").collect()}


def _verdicts(df):
    return {(r.workflow_job_id, r.node_key): r.verdict for r in df.collect()}


def test_skips_travel_down_a_chain_but_not_across_a_failure_edge(spark):
    nodes = _nodes(spark, [
        (1, "a", "job", "failed", 10, [("b", "success"), ("d", "failure")]),
        (1, "b", "job", "pending", 10, [("c", "success")]),
        (1, "c", "job", "pending", 10, []),
        (1, "d", "job", "pending", 10, []),
    ])
    got = _statuses(graphs.propagate_skips(nodes))
    assert got == {(1, "a"): "failed", (1, "b"): "skipped", (1, "c"): "skipped", (1, "d"): "pending"}
    assert _verdicts(graphs.node_readiness(graphs.propagate_skips(nodes))) == {(1, "d"): "ready"}


def test_diamond_waits_for_all_parents_and_cycles_block(spark):
    nodes = _nodes(spark, [
        (2, "a", "job", "successful", 10, [("b", "success"), ("c", "failure")]),
        (2, "b", "job", "pending", 10, [("d", "always")]),
        (2, "c", "job", "pending", 10, [("d", "always")]),
        (2, "d", "job", "pending", 10, []),
        (3, "x", "job", "pending", 10, [("y", "success")]),
        (3, "y", "job", "pending", 10, [("x", "success")]),
        (4, "r", "job", "pending", None, []),  # a root job node without a template
        (4, "g", "approval", "pending", None, [("h", "bogus")]),
        (4, "h", "job", "pending", 10, []),
    ])
    assert _verdicts(graphs.node_readiness(nodes))[(4, "r")] == "skipped"
    settled = graphs.propagate_skips(nodes)
    assert _statuses(settled)[(2, "c")] == "skipped"
    assert _statuses(settled)[(4, "r")] == "skipped"
    assert _verdicts(graphs.node_readiness(settled)) == {
        (2, "b"): "ready", (2, "d"): "blocked", (3, "x"): "blocked", (3, "y"): "blocked",
        (4, "g"): "ready", (4, "h"): "blocked"}


def test_workflow_outcomes_roll_up(spark):
    workflows = spark.createDataFrame([(i,) for i in range(1, 6)], "id BIGINT")
    nodes = _nodes(spark, [
        (1, "a", "job", "failed", 1, []), (1, "b", "job", "successful", 1, []),
        (2, "a", "job", "failed", 1, []), (2, "b", "job", "canceled", 1, []),
        (3, "a", "job", "running", 1, []), (3, "b", "job", "canceled", 1, []),
        (4, "a", "approval", "approved", None, []), (4, "b", "job", "skipped", 1, []),
    ])
    got = {r.workflow_job_id: r.status for r in graphs.workflow_outcomes(workflows, nodes).collect()}
    # Workflow 5 has no nodes and succeeds; a handled failure still fails the workflow.
    assert got == {1: "failed", 2: "canceled", 3: "running", 4: "successful", 5: "successful"}


AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)


@pytest.mark.parametrize("rule, anchor, expected, status", [
    ("DTSTART:20240131T090000Z RRULE:FREQ=MONTHLY", None, datetime(2024, 3, 31, 9), "ok"),
    ("DTSTART:20240101T000000Z RRULE:FREQ=DAILY;COUNT=3", None, None, "exhausted"),
    ("RRULE:FREQ=HOURLY;INTERVAL=6", datetime(2024, 1, 30, 1), datetime(2024, 1, 31, 1), "ok"),
    ("DTSTART:20240101T000000Z RRULE:FREQ=FORTNIGHTLY", None, None, "invalid"),
    ("DTSTART:20240101T000000Z RRULE:FREQ=DAILY;INTERVAL=0", None, None, "invalid"),
    ("", None, None, "invalid"),
])
def test_next_occurrence_is_strictly_after_as_of(spark, rule, anchor, expected, status):
    # The first case starts on January 31: February has no 31st, so the rule skips to March.
    as_of = datetime(2024, 2, 1, tzinfo=timezone.utc) if "MONTHLY" in rule else AS_OF
    schedules = spark.createDataFrame([(1, rule, anchor)], "id BIGINT, rrule STRING, next_run TIMESTAMP")
    found = next_occurrences(schedules, as_of).first()
    assert (found.next_run, found.rule_status) == (expected, status)


def test_next_occurrences_table(spark):
    schedules = spark.createDataFrame(
        [(1, "DTSTART:20240101T120000Z RRULE:FREQ=DAILY", datetime(2024, 1, 1, 12)),
         (2, "not a rule", datetime(2024, 1, 1))], "id BIGINT, rrule STRING, next_run TIMESTAMP")
    got = {r.schedule_id: (r.next_run, r.rule_status) for r in next_occurrences(schedules, AS_OF).collect()}
    assert got == {1: (datetime(2024, 1, 31, 12), "ok"), 2: (None, "invalid")}


def test_ledger_append_is_idempotent_and_keeps_existing_rows(spark):
    path = f"{tempfile.mkdtemp(prefix='ledger-')}/ledger"
    rows = spark.createDataFrame([("r", 1, 5), ("r", 1, 3), ("r", 2, 9)], "run STRING, seq BIGINT, v BIGINT")
    first = append_new(rows, path, ["run", "seq"], order_by=[F.col("v").asc()])
    assert sorted(tuple(r) for r in first.collect()) == [("r", 1, 3), ("r", 2, 9)]
    assert append_new(rows, path, ["run", "seq"]).count() == 0
    more = spark.createDataFrame([("r", 2, 0), ("s", 1, 1)], "run STRING, seq BIGINT, v BIGINT")
    assert [tuple(r) for r in append_new(more, path, ["run", "seq"]).collect()] == [("s", 1, 1)]
    ledger = spark.read.parquet(path).drop("batch")
    assert sorted(tuple(r) for r in ledger.collect()) == [("r", 1, 3), ("r", 2, 9), ("s", 1, 1)]


def test_failure_model_learns_a_planted_signal(spark):
    # Made-up history: template 1 fails four times in five, template 2 one time in ten.
    jobs, events = [], []
    for i in range(2000):
        template = 1 + i % 2
        fails = (i // 2) % 5 != 0 if template == 1 else (i // 2) % 10 == 0
        status = "failed" if fails else "successful"
        jobs.append((i, "j", template, 1, status, "manual", "{}", None, False,
                     datetime(2024, 1, 1 + i % 28), None))
        events.append((f"run-{i}", i, 1, "runner_on_failed" if fails and i % 3 == 0 else "runner_on_ok",
                       datetime(2024, 1, 1), datetime(2024, 1, 1), f"h{i % 7}", ""))
    job_df = spark.createDataFrame(jobs, SCHEMAS["unified_jobs"])
    run_df = spark.createDataFrame([(f"run-{i}", i) for i in range(2000)], "id STRING, unified_job_id BIGINT")
    event_df = spark.createDataFrame(events, SCHEMAS["job_events"])
    features = risk.failure_features(job_df, run_df, event_df).filter(F.col("label").isNotNull())
    train, held_out = features.randomSplit([0.7, 0.3], seed=11)
    model = risk.fit_failure_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(held_out))
    assert auc > 0.85


def test_failure_streaks_cross_days(spark):
    from datetime import timedelta

    from runlens.operators.streaks import failure_streaks

    t0 = datetime(2024, 1, 1, 22)
    # (host, hours after t0, state): host 1 fails from day 1 22:00 through day 3,
    # with day 2 failing throughout; host 2 ends on an open streak; host 3 never fails.
    plan = [(1, 0, "successful"), (1, 1, "failed"), (1, 3, "lost"), (1, 20, "failed"),
            (1, 26, "failed"), (1, 50, "successful"), (1, 51, "failed"),
            (2, 0, "failed"), (2, 1, "canceled"), (2, 30, "failed"), (2, 31, "failed"),
            (3, 0, "successful"), (3, 1, "running"), (None, 2, "failed")]
    runs = spark.createDataFrame(
        [(f"run-{i}", host, state, t0 + timedelta(hours=h) if state != "running" else None)
         for i, (host, h, state) in enumerate(plan)],
        "id STRING, runner_host_id BIGINT, state STRING, finished_at TIMESTAMP")
    got = {r.runner_host_id: (r.runs, r.failures, r.longest_streak, r.current_streak, r.current_streak_since)
           for r in failure_streaks(runs).collect()}
    assert got == {
        1: (7, 5, 4, 1, t0 + timedelta(hours=51)),
        2: (4, 3, 2, 2, t0 + timedelta(hours=30)),
        3: (1, 0, 0, 0, None),
    }
