"""Retention: what a policy removes, and the survivor tables after removing it.

Expired jobs are found with a filter; every dependent row is found with a
semi-join to the expired runs (so the event feed is scanned once and never
shuffled in full when the expired set is small). Nothing is deleted in place:
purging rewrites each table without the purged rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.time import DEFAULT_AS_OF, ts_lit

DEFAULT_DAYS = 90
FINISHED = ["successful", "failed", "canceled", "error"]


def expired_jobs(jobs: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """``(job_id)`` of finished jobs older than ``days``; none when ``days <= 0``."""
    if days <= 0:
        return jobs.limit(0).select(F.col("id").alias("job_id"))
    return jobs.filter(F.col("status").isin(*FINISHED) & F.col("finished_at").isNotNull()
                       & (F.col("finished_at") < ts_lit(as_of - timedelta(days=days)))).select(
        F.col("id").alias("job_id"))


def retention_sweep(jobs: DataFrame, runs: DataFrame, job_events: DataFrame, outbox: DataFrame,
                    as_of: datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """``(table_name, row_key, job_id)`` for every row the policy removes."""
    expired = expired_jobs(jobs, as_of, days)
    expired_runs = runs.select(F.col("id").alias("run_id"), F.col("unified_job_id").alias("job_id")).join(
        expired, "job_id")
    job_rows = expired.select(F.lit("unified_jobs").alias("table_name"),
                              F.col("job_id").cast("string").alias("row_key"), "job_id")
    run_rows = expired_runs.select(F.lit("execution_runs").alias("table_name"), F.col("run_id").alias("row_key"),
                                   "job_id")
    event_rows = (job_events.select(F.col("execution_run_id").alias("run_id"), "seq")
                  .join(expired_runs, "run_id").groupBy("run_id", "seq").agg(F.any_value("job_id").alias("job_id"))
                  .select(F.lit("job_events").alias("table_name"),
                          F.concat(F.col("run_id"), F.lit(":"), F.col("seq").cast("string")).alias("row_key"),
                          "job_id"))
    outbox_rows = (outbox.select("id", F.col("execution_run_id").alias("run_id")).join(expired_runs, "run_id")
                   .select(F.lit("execution_outbox").alias("table_name"), F.col("id").cast("string").alias("row_key"),
                           "job_id"))
    return job_rows.unionByName(run_rows).unionByName(event_rows).unionByName(outbox_rows)


def survivors(expired: DataFrame, jobs: DataFrame, runs: DataFrame, job_events: DataFrame,
              outbox: DataFrame) -> dict[str, DataFrame]:
    """Each history table without the jobs in ``expired`` (``job_id``) and the rows that depend on them.

    Events and messages are matched by run alone, so only ids of expired runs
    travel to them and all copies of an event go together.
    """
    gone = runs.join(expired, runs.unified_job_id == F.col("job_id"), "left_semi").select(F.col("id").alias("run_id"))
    return {
        "unified_jobs": jobs.join(expired, jobs.id == F.col("job_id"), "left_anti"),
        "execution_runs": runs.join(gone, runs.id == F.col("run_id"), "left_anti"),
        "job_events": job_events.join(gone, job_events.execution_run_id == F.col("run_id"), "left_anti"),
        "execution_outbox": outbox.join(gone, outbox.execution_run_id == F.col("run_id"), "left_anti"),
    }
