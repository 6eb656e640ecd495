"""Streams give the batch answer whatever the micro-batch split, and survive restarts."""

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from runlens.plans import rules, streams
from runlens.sources.ledger import read_ledger
from runlens.sources.tables import SCHEMAS, Tables
from runlens.streaming.dedup import dedup_feed
from runlens.streaming.feeds import read_feed
from runlens.streaming.liveness import ALERT_SCHEMA, SIGN_SCHEMA, STATE_PARTITIONS, ArrivalGate, alerts
from runlens.streaming.replay import end_feed, replay_as_feed
from runlens.streaming.runner import run_available
from tests.helpers import assert_same, folder_size, scale_dir, write_matching_jobs


@pytest.fixture(scope="module")
def odd():
    return scale_dir("odd")


@pytest.mark.parametrize("slices", [2, 7])
def test_event_rates_do_not_depend_on_batches(spark, odd, slices):
    out = tempfile.mkdtemp(prefix="rates-")
    assert_same(streams.stream_event_rates(spark, odd, out_dir=out, slices=slices),
                streams.STREAM_EVENT_RATES_SQL, odd)
    late = spark.read.parquet(f"{out}/rates/late/*")
    assert late.filter(F.col("reason") != "late").count() == 0


@pytest.mark.parametrize("slices", [2, 7])
def test_run_liveness_does_not_depend_on_batches(spark, odd, slices):
    assert_same(streams.stream_run_liveness(spark, odd, slices=slices),
                streams.STREAM_RUN_LIVENESS_SQL, odd)


def test_trigger_stream_equals_batch_matches(spark, odd):
    assert_same(streams.stream_trigger_matches(spark, odd, slices=5), rules.MATCH_TRIGGERS_SQL, odd)


def test_dedup_resumes_after_restart_without_loss_or_repeats(spark, odd):
    out = tempfile.mkdtemp(prefix="dedup-")
    first, second = _halves(spark, odd)
    ledger = f"{out}/ledger"

    def catch_up():
        feed = read_feed(spark, f"{out}/feed", SCHEMAS["job_events"])
        run_available(dedup_feed(feed, ledger), f"{out}/checkpoint")

    replay_as_feed(first, "received_at", f"{out}/feed", 3, catch_up, prefix="a")
    # The query stopped; more of the feed lands, and the same checkpoint resumes.
    replay_as_feed(second, "received_at", f"{out}/feed", 2, catch_up, prefix="b")
    end_feed(spark, SCHEMAS["job_events"], "received_at", END, f"{out}/feed", catch_up)
    catch_up()  # finds nothing new
    assert_same(read_ledger(spark, ledger).select(*streams.EVENT_COLUMNS), streams.STREAM_DEDUP_EVENTS_SQL, odd)


def test_dedup_keeps_the_first_of_copies_near_and_far(spark):
    """Made-up copies of one event: in one batch, in the next, and hours later in the batch of its first copy."""
    out = tempfile.mkdtemp(prefix="copies-")
    rows = [("A", 1, 0, 1), ("A", 1, 0, 2), ("A", 1, 0, 300), ("B", 1, 0, 250), ("B", 1, 0, 290), ("C", 1, 299, 300),
            ("C", 1, 299, 305)]
    events = spark.createDataFrame([_event(run, seq, at, came) for run, seq, at, came in rows], SCHEMAS["job_events"])
    for slices in (1, 3):
        ledger, feed = f"{out}/ledger-{slices}", f"{out}/feed-{slices}"

        def catch_up():
            run_available(dedup_feed(read_feed(spark, feed, SCHEMAS["job_events"]), ledger), f"{out}/checkpoint-{slices}")

        replay_as_feed(events, "received_at", feed, slices, catch_up)
        end_feed(spark, SCHEMAS["job_events"], "received_at", END, feed, catch_up)
        found = read_ledger(spark, ledger).collect()
        assert sorted((r.execution_run_id, r.received_at) for r in found) == [("A", _at(1)), ("B", _at(250)), ("C", _at(300))]


def test_dedup_knows_copies_by_their_key_alone(spark):
    """Made-up events over 40 days; a copy of the first comes on the last day and claims that day's event time."""
    tables = tempfile.mkdtemp(prefix="days-")
    out = f"{tables}/out"
    rows = [_event("A", day, 1440 * day) for day in range(40)] + [_event("A", 0, 1440 * 39)]
    spark.createDataFrame(rows, SCHEMAS["job_events"]).repartition(4).write.parquet(f"{tables}/job_events.parquet")
    found = streams.stream_dedup_events(spark, tables, out_dir=out, slices=2).collect()
    assert sorted((r.seq, r.received_at) for r in found) == [(day, _at(1440 * day)) for day in range(40)]
    # The number of files follows the tasks of a batch, not the days that its events fall on.
    assert sum(f.endswith(".parquet") for _, _, files in os.walk(f"{out}/events") for f in files) < 40


@pytest.mark.parametrize("job", [streams.stream_trigger_matches, streams.stream_event_rates, streams.stream_run_liveness])
def test_a_second_run_in_one_folder_changes_nothing(spark, odd, job):
    out = tempfile.mkdtemp(prefix="again-")
    first = sorted(job(spark, odd, out_dir=out, slices=2).collect())
    assert sorted(job(spark, odd, out_dir=out, slices=2).collect()) == first != []


T0 = datetime(2024, 1, 10, 12, 0, 0)
END = 1_893_456_000_000_000  # 2030, long after every row


def _event(run, seq, minutes, arrival_minutes=None, event_type="runner_on_ok"):
    ts = T0 + timedelta(minutes=minutes)
    received = T0 + timedelta(minutes=arrival_minutes if arrival_minutes is not None else minutes)
    return (run, 1, seq, event_type, ts, received, "h", "")


def _run_liveness(spark, rows, runs):
    out = tempfile.mkdtemp(prefix="live-")
    feed_rows = spark.createDataFrame(rows, SCHEMAS["job_events"])
    run_table = spark.createDataFrame(runs, "id STRING, runner_host_id BIGINT")
    gate = ArrivalGate(f"{out}/gate", run_table)

    def alert():
        run_available(alerts(read_feed(spark, gate.signs_dir, SIGN_SCHEMA))
                      .writeStream.format("parquet").option("path", f"{out}/alerts"), f"{out}/c2")

    def catch_up():
        run_available(gate.writer(read_feed(spark, f"{out}/feed", SCHEMAS["job_events"])), f"{out}/c1")
        alert()

    replay_as_feed(feed_rows, "received_at", f"{out}/feed", 4, catch_up)
    gate.close_feed(spark)
    alert()
    got = spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts").collect()
    return sorted((r.run_id, r.alert, r.ts) for r in got)


def _at(minutes):
    return T0 + timedelta(minutes=minutes)


def test_liveness_alerts_by_hand(spark):
    rows = [
        # Local run L: a 4-minute gap (stale, revived), then silence until lost.
        _event("L", 1, 0), _event("L", 2, 1), _event("L", 3, 5),
        _event("L", 3, 5, arrival_minutes=6),  # a copy, arriving later
        _event("L", 4, 40),  # after lost: ignored
        # Remote run R: stale, never lost; its finish (minute 3) revives nothing and ends it.
        _event("R", 1, 0), _event("R", 2, 3, event_type="playbook_on_stats"), _event("R", 3, 30),
        # Run X is not in the run table, so it counts as local. Its second row
        # arrives at 75 with event time 45, older than 74 - 10: dropped as late.
        _event("X", 1, 50), _event("X", 2, 45, arrival_minutes=75),
        # Run K never pauses 2 minutes; it sets the final watermark to 90 - 10.
        _event("K", 1, 0), _event("K", 2, 1.5), _event("K", 3, 3), _event("K", 4, 4.5),
        _event("K", 5, 90, event_type="playbook_on_stats"),
    ]
    rows += [_event("K", 100 + m, m) for m in range(6, 90)]
    got = _run_liveness(spark, rows, [("L", None), ("R", 7), ("K", 3)])
    assert got == sorted([
        ("L", "stale", _at(3)), ("L", "revived", _at(5)), ("L", "stale", _at(7)), ("L", "lost", _at(17)),
        ("R", "stale", _at(2)),
        ("X", "stale", _at(52)), ("X", "lost", _at(62)),
    ])


def test_liveness_holds_alerts_past_the_final_watermark(spark):
    # A run silent from minute 0: stale at 2 is due; lost at 12 is not, since
    # the feed ends at 20 and the final watermark is 10.
    rows = [_event("S", 1, 0), _event("Z", 1, 20)]
    got = _run_liveness(spark, rows, [("S", None), ("Z", None)])
    assert got == [("S", "stale", _at(2))]


def test_signs_take_a_row_per_run_and_minute(spark):
    """A run that reports every second for ten minutes, as made up here."""
    out = tempfile.mkdtemp(prefix="signs-")
    events = spark.createDataFrame([_event("A", s, s / 60) for s in range(600)], SCHEMAS["job_events"])
    gate = ArrivalGate(f"{out}/gate", spark.createDataFrame([("A", None)], "id STRING, runner_host_id BIGINT"))
    gate.process(events, 0)
    signs = spark.read.schema(SIGN_SCHEMA).parquet(f"{gate.signs_dir}/*")
    assert signs.count() == 10
    assert signs.agg(F.min("first_ts"), F.max("last_ts")).first()[:] == (_at(0), _at(599 / 60))


def test_dedup_holds_back_only_the_last_minutes(spark):
    """Made-up events an hour apart: nothing but the newest waits for copies, and no other state is kept."""
    out = tempfile.mkdtemp(prefix="held-")
    events = spark.createDataFrame([_event("A", n, 60 * n) for n in range(20)], SCHEMAS["job_events"])
    replay_as_feed(events, "received_at", f"{out}/feed", 1, lambda: run_available(
        dedup_feed(read_feed(spark, f"{out}/feed", SCHEMAS["job_events"]), f"{out}/ledger"), f"{out}/checkpoint"))
    assert read_ledger(spark, f"{out}/ledger").count() == 19
    assert not os.path.exists(f"{out}/checkpoint/state")


def test_trigger_stream_stores_requests_compactly(spark):
    """Made-up jobs that all match one rule."""
    tables, out = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="compact-")
    write_matching_jobs(spark, tables, 20_000)
    assert streams.stream_trigger_matches(spark, tables, out_dir=out, slices=2).count() == 20_000
    assert folder_size(f"{out}/launch_requests") < 30 * 20_000


def test_routing_stream_delivers_each_event_once(spark, odd):
    from runlens.operators import graphs as graph_ops
    from runlens.operators.notifications import route_notifications
    from runlens.streaming.notify import route_stream

    t = Tables(spark, odd)
    advanced = graph_ops.advance(t.workflow_jobs, t.workflow_job_nodes, t.unified_jobs)
    events = graph_ops.lifecycle_events(advanced, t.workflow_jobs, detailed=True).checkpoint(eager=True)
    # An arrival time made up for the test, so the events can be cut into a feed.
    fed = events.withColumn("arrived", F.timestamp_seconds(F.abs(F.hash("occurrence_id")) % 86400))
    out = tempfile.mkdtemp(prefix="route-")
    feed = f"{out}/feed"

    def catch_up():
        writer = route_stream(read_feed(spark, feed, fed.schema), t.workflow_jobs, t.job_templates,
                              f"{out}/deliveries", f"{out}/rejects")
        run_available(writer, f"{out}/checkpoint")

    replay_as_feed(fed, "arrived", feed, 3, catch_up, prefix="a")
    replay_as_feed(fed, "arrived", feed, 2, catch_up, prefix="b")  # every event again
    want = route_notifications(events, t.workflow_jobs, t.job_templates)
    got = read_ledger(spark, f"{out}/deliveries")
    kept = want.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    assert got.count() == kept.count() > 0
    assert got.exceptAll(kept.select(*got.columns)).count() == 0


def _halves(spark, odd):
    events = Tables(spark, odd).job_events
    cut = events.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    return (events.filter(F.unix_micros("received_at") < cut),
            events.filter(F.unix_micros("received_at") >= cut))


def test_liveness_resumes_after_restart(spark, odd):
    first, second = _halves(spark, odd)
    out = tempfile.mkdtemp(prefix="live-restart-")
    runs = Tables(spark, odd).execution_runs

    def run_once():
        gate = ArrivalGate(f"{out}/gate", runs)
        run_available(gate.writer(read_feed(spark, f"{out}/feed", SCHEMAS["job_events"])), f"{out}/c1")
        run_available(alerts(read_feed(spark, gate.signs_dir, SIGN_SCHEMA))
                      .writeStream.format("parquet").option("path", f"{out}/alerts"), f"{out}/c2")

    replay_as_feed(first, "received_at", f"{out}/feed", 2, run_once, prefix="a")
    # Both queries stopped; the rest of the feed lands and both resume from their checkpoints.
    replay_as_feed(second, "received_at", f"{out}/feed", 2, run_once, prefix="b")
    ArrivalGate(f"{out}/gate", runs).close_feed(spark)
    run_once()
    assert_same(spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts"), streams.STREAM_RUN_LIVENESS_SQL, odd)


def test_event_rates_resume_after_restart(spark, odd):
    from runlens.streaming.rates import EventRates

    first, second = _halves(spark, odd)
    out = tempfile.mkdtemp(prefix="rates-restart-")

    def run_once():
        run_available(EventRates(f"{out}/rates").writer(read_feed(spark, f"{out}/feed", SCHEMAS["job_events"])),
                      f"{out}/checkpoint")

    replay_as_feed(first, "received_at", f"{out}/feed", 2, run_once, prefix="a")
    replay_as_feed(second, "received_at", f"{out}/feed", 2, run_once, prefix="b")
    rates = EventRates(f"{out}/rates")
    rates.flush_open_windows(spark)
    assert_same(rates.windows(spark), streams.STREAM_EVENT_RATES_SQL, odd)


def test_trigger_stream_resumes_after_restart(spark, odd):
    from runlens.plans.rules import record_fires
    from runlens.streaming.triggers import match_stream

    t = Tables(spark, odd)
    jobs = t.unified_jobs
    cut = jobs.agg(F.percentile_approx(F.unix_micros("created_at"), 0.5)).first()[0]
    out = tempfile.mkdtemp(prefix="fires-restart-")

    def record(matches, batch_id):
        return record_fires(matches, f"{out}/fires", f"{out}/requests", batch_id=batch_id)

    def run_once():
        feed = read_feed(spark, f"{out}/feed", SCHEMAS["unified_jobs"])
        run_available(match_stream(feed, t.event_triggers, record), f"{out}/checkpoint")

    replay_as_feed(jobs.filter(F.unix_micros("created_at") < cut), "created_at", f"{out}/feed", 2, run_once, prefix="a")
    replay_as_feed(jobs.filter(F.unix_micros("created_at") >= cut), "created_at", f"{out}/feed", 2, run_once, prefix="b")
    run_once()  # nothing new: appends nothing
    assert_same(read_ledger(spark, f"{out}/fires").select(*streams.MATCH_COLUMNS), rules.MATCH_TRIGGERS_SQL, odd)


def test_liveness_keeps_its_state_in_few_partitions(spark, odd):
    """Each partition starts a Python worker per micro-batch, whatever the session's number of shuffle partitions."""
    out, usual = tempfile.mkdtemp(prefix="live-state-"), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        streams.stream_run_liveness(spark, odd, out_dir=out, slices=1)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert len([p for p in os.listdir(f"{out}/checkpoint-alerts/state/0") if p.isdigit()]) == STATE_PARTITIONS
