"""Laws of the jobs that write tables: reruns, round trips and partitions of the input."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runlens.plans import catalog, enrich, events, handover, notify, rules, streams
from runlens.sources.catalog import check_columns
from runlens.sources.tables import Tables
from tests.helpers import assert_same, assert_same_rows, scale_dir, spark_rows, folder_size, write_matching_jobs


@pytest.fixture(scope="module")
def odd():
    return scale_dir("odd")


def snapshot(base_dir: str, replaced_dir: str) -> str:
    """A table folder: the tables written to ``replaced_dir``, the rest linked from ``base_dir``."""
    folder = tempfile.mkdtemp(prefix="snapshot-")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)
        replaced = os.path.join(replaced_dir, name)
        os.symlink(replaced if os.path.exists(replaced) else path, os.path.join(folder, name))
    return folder


def test_ingest_takes_earliest_copies_and_rerun_replaces(spark, odd):
    out = tempfile.mkdtemp(prefix="ingest-")
    first = events.ingest_job_events(spark, odd, out_dir=out)
    assert_same(first, events.INGEST_JOB_EVENTS_SQL, odd)
    rows, quarantined = first.count(), spark.read.parquet(f"{out}/quarantine").count()
    again = events.ingest_job_events(spark, odd, out_dir=out)
    assert again.count() == rows
    assert spark.read.parquet(f"{out}/quarantine").count() == quarantined


def test_invalid_events_are_set_aside(spark):
    from datetime import datetime

    from runlens.operators.events import clean_events
    from runlens.sources.tables import SCHEMAS

    t = datetime(2024, 1, 5, 10)
    feed = spark.createDataFrame([
        ("r", 7, 1, "runner_on_ok", t, t, "h", "x"),
        ("r", 7, 0, "runner_on_ok", t, t, "h", "x"),        # seq below 1
        ("r", 7, 2, "   ", t, t, "h", "x"),                  # blank event type
        ("r", 7, 1, "runner_on_ok", t, datetime(2024, 1, 5, 11), None, "x"),  # a later copy
        ("R", 7, 1, "runner_on_ok", t, t, "h", "x"),         # ids compare exactly
    ], SCHEMAS["job_events"])
    clean, quarantine = clean_events(feed)
    got = sorted((r.execution_run_id, r.seq, r.copies, r.host_name, r.received_at) for r in clean.collect())
    assert got == [("R", 1, 1, "h", t), ("r", 1, 2, "h", t)]
    assert quarantine.count() == 2
    assert quarantine.filter(F.col("reason").isNull()).count() == 0


def test_ledger_append_twice_appends_nothing(spark, odd):
    path = f"{tempfile.mkdtemp(prefix='ledger-')}/ledger"
    assert_same(events.ledger_append(spark, odd, ledger_path=path), events.LEDGER_APPEND_SQL, odd)
    assert events.ledger_append(spark, odd, ledger_path=path).count() == 0


def test_trigger_fires_land_once_and_request_launches(spark, odd):
    out = tempfile.mkdtemp(prefix="fires-")
    first = rules.trigger_fire_ledger(spark, odd, out_dir=out)
    assert_same(first, rules.MATCH_TRIGGERS_SQL, odd)
    assert rules.trigger_fire_ledger(spark, odd, out_dir=out).count() == 0
    launches = spark.read.json(f"{out}/launch_requests")
    assert launches.count() == first.filter(F.col("target_kind") != "none").count()


def test_launch_requests_are_stored_compactly(spark):
    """Made-up jobs that all match one rule."""
    tables, out = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="compact-")
    write_matching_jobs(spark, tables, 20_000)
    assert rules.trigger_fire_ledger(spark, tables, out_dir=out).count() == 20_000
    assert spark.read.json(f"{out}/launch_requests").count() == 20_000
    assert folder_size(f"{out}/launch_requests") < 30 * 20_000


def test_notification_fanout_delivers_once(spark, odd):
    out = tempfile.mkdtemp(prefix="fanout-")
    first = notify.notification_fanout(spark, odd, out_dir=out)
    routed = notify.route_notifications(spark, odd)
    assert first.count() == routed.filter(F.col("reject_reason").isNull()).count()
    assert notify.notification_fanout(spark, odd, out_dir=out).count() == 0
    flagged = spark.read.parquet(f"{out}/workflow_jobs.parquet")
    started = routed.filter(F.col("event") == "started").select("subject_id").distinct().count()
    assert started == 0 or flagged.filter("started_notified").count() >= started


def test_export_payload_round_trips_to_its_run(spark, odd):
    out = tempfile.mkdtemp(prefix="export-")
    envelopes = enrich.export_execution_requests(spark, odd, out_dir=out)
    decoded = envelopes.select(
        "execution_run_id", "unified_job_id",
        F.get_json_object("payload", "$.execution_run_id").alias("run_back"),
        F.get_json_object("payload", "$.manifest_version").alias("version"),
        F.get_json_object("payload", "$.unified_job_id").cast("bigint").alias("job_back"))
    assert decoded.count() > 0
    assert decoded.filter((F.col("run_back") != F.col("execution_run_id"))
                          | (F.col("job_back") != F.col("unified_job_id"))
                          | (F.col("version") != "1")).count() == 0
    assert envelopes.select("execution_run_id").distinct().count() == envelopes.count()


def test_retention_purge_partitions_input_and_second_pass_purges_nothing(spark, odd):
    out = tempfile.mkdtemp(prefix="purge-")
    counts = {r.table_name: r for r in notify.retention_purge(spark, odd, days=30, out_dir=out).collect()}
    assert set(counts) == {"unified_jobs", "execution_runs", "job_events", "execution_outbox"}
    assert all(r.purged + r.rows_after == r.rows_before for r in counts.values())
    assert counts["unified_jobs"].purged > 0
    survivors = snapshot(odd, out)
    kept_jobs = spark.read.parquet(f"{survivors}/unified_jobs.parquet").select("id")
    purged_jobs = (spark.read.parquet(f"{odd}/unified_jobs.parquet").select("id")
                   .join(kept_jobs, "id", "left_anti").withColumnRenamed("id", "unified_job_id"))
    for table in ("execution_runs", "job_events"):
        kept = spark.read.parquet(f"{survivors}/{table}.parquet")
        assert kept.join(purged_jobs, "unified_job_id", "left_semi").count() == 0
    again = notify.retention_purge(spark, survivors, days=30, out_dir=tempfile.mkdtemp(prefix="purge2-"))
    assert all(r.purged == 0 for r in again.collect())


def test_streamed_notifications_equal_the_batch_and_land_once(spark, tmp_path):
    source = scale_dir("sf0.01")
    expected = notify.route_notifications(spark, source).filter("reject_reason IS NULL").drop("reject_reason")
    for _ in range(2):
        got = streams.stream_route_notifications(spark, source, out_dir=str(tmp_path))
        assert_same_rows(*spark_rows(got), *spark_rows(expected))


def test_publishing_names_a_column_of_the_wrong_type():
    declared = StructType.fromDDL("id BIGINT, capacity STRING, enabled BOOLEAN")
    with pytest.raises(ValueError, match="column capacity of table runner_hosts"):
        check_columns("runner_hosts", declared)
    with pytest.raises(ValueError, match="lacks the column enabled"):
        check_columns("runner_hosts", StructType.fromDDL("id BIGINT, capacity INT"))


def test_parts_of_all_organizations_make_up_each_table(spark, odd):
    out = tempfile.mkdtemp(prefix="handover-")
    for _ in range(2):
        counts = handover.split_history_by_organization(spark, odd, out_dir=out).collect()
    table = "execution_runs"
    owners = [r.organization_id for r in counts if r.table_name == table]
    parts = [spark_rows(handover.organization_table(spark, out, table, owner)) for owner in owners]
    whole = Tables(spark, odd).execution_runs
    assert len(owners) > 2 and all(rows for _, rows in parts)
    assert_same_rows(whole.columns, [row for _, rows in parts for row in rows], *spark_rows(whole))
    plan = handover.organization_table(spark, out, table, owners[0])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan
