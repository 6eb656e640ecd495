"""Stored results that later runs update or purge: run summaries and archived logs."""

import glob
import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from runlens.plans import events
from tests.helpers import assert_same, duck, scale_dir


@pytest.fixture(scope="module")
def odd():
    return scale_dir("odd")


def test_summary_from_daily_batches_equals_one_calculation(spark, odd):
    """The feed of the last days, so that runs get events, and late copies, on several of them."""
    tables, out = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="summary-")
    duck(odd).execute(f"COPY (SELECT * FROM job_events WHERE received_at >= TIMESTAMPTZ '2024-01-27 00:00:00+00') "
                      f"TO '{tables}/job_events.parquet'")
    sql = events.REFRESH_RUN_SUMMARY_SQL
    assert_same(events.refresh_run_summary(spark, tables, out_dir=out), sql, tables)
    # Applied again, the last day changes nothing.
    day = date(2024, 1, 31)
    events.apply_event_day(spark.read.parquet(f"{out}/arrived").filter(F.col("day") == F.lit(day)), day, out)
    assert_same(events.run_summary(spark, out), sql, tables)


def test_a_batch_is_shuffled_once(spark, odd):
    """Grouping and the comparison with the log share one shuffle of the events; the log takes the other."""
    log = spark.createDataFrame([], events.summary.LOG_SCHEMA)
    plan = events.summary.news(spark.read.parquet(f"{odd}/job_events.parquet"), log)._jdf.queryExecution().executedPlan()
    assert plan.toString().count("Exchange hashpartitioning") <= 2


def test_purge_deletes_the_chunks_of_expired_jobs_only(spark, odd):
    out = tempfile.mkdtemp(prefix="archive-")
    before = events.archive_run_logs(spark, odd, out_dir=out).toPandas()
    files = lambda: {p: os.path.getmtime(p) for p in glob.glob(f"{out}/logs/**/*.parquet", recursive=True)}
    old = files()
    fates = events.purge_archived_logs(spark, odd, days=60, out_dir=out).toPandas()
    gone = set(fates[fates.purged][["execution_run_id", "chunk"]].itertuples(index=False, name=None))
    assert len(fates) == len(before) and 0 < len(gone) < len(before)
    left = events.archived_logs(spark, out).toPandas()
    logs = lambda rows: {(r.execution_run_id, r.chunk): r.log for r in rows.itertuples()}
    assert logs(left) == {k: v for k, v in logs(before).items() if k not in gone}
    new = files()
    assert any(new.get(p) == at for p, at in old.items())  # dates without purged chunks keep their files
    again = events.purge_archived_logs(spark, odd, days=60, out_dir=out)
    assert again.count() == len(left) and again.filter("purged").isEmpty()
    assert files() == new


def test_a_batch_is_compared_with_the_log_of_its_own_runs(spark):
    """A made-up log of a thousand runs, and a batch with events of two of them."""
    log = spark.range(1000).selectExpr("concat('run-', id) AS execution_run_id", "0L AS block", "2L AS mask")
    batch = spark.createDataFrame([("run-1",), ("run-2",), ("run-2",), ("new",)], "execution_run_id STRING")
    found = {r.execution_run_id for r in events.summary.log_of_runs(log, batch).collect()}
    assert {"run-1", "run-2"} <= found and len(found) < 10
