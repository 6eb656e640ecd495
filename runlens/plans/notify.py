"""Notification, claim and retention jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.time import DEFAULT_AS_OF
from runlens.operators import claims, graphs, notifications, retention
from runlens.plans.graphs import merge_advance
from runlens.plans.workspace import fresh_workspace
from runlens.session import checkpoint_dir
from runlens.sources.ledger import append_new
from runlens.sources.tables import Tables

AS_OF_SQL = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"


def _routed(spark: SparkSession, tables_dir: str, as_of: datetime):
    t = Tables(spark, tables_dir)
    advanced = graphs.advance(t.workflow_jobs, t.workflow_job_nodes, t.unified_jobs, as_of).checkpoint(eager=True)
    events = graphs.lifecycle_events(advanced, t.workflow_jobs, detailed=True)
    return t, advanced, events, notifications.route_notifications(events, t.workflow_jobs, t.job_templates)


def route_notifications(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One keyed delivery row per lifecycle event and matching notification policy."""
    return _routed(spark, tables_dir, as_of)[3]


def notification_fanout(spark: SparkSession, tables_dir: str, as_of: DataFrame | datetime = DEFAULT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Advance workflows, route their events, and append new deliveries to the ledger exactly once.

    Writes under ``out_dir``: the delivery ledger, rejected deliveries, and the
    node and workflow tables with the advance merged and the notified flags set.
    Returns the deliveries appended by this run.
    """
    t, advanced, events, routed = _routed(spark, tables_dir, as_of)
    out = out_dir or fresh_workspace(spark, "notification_fanout")
    routed = routed.checkpoint(eager=True)
    append_new(routed.filter(F.col("reject_reason").isNotNull()), f"{out}/rejected", ["idempotency_key"])
    appended = append_new(routed.filter(F.col("reject_reason").isNull()).drop("reject_reason"),
                          f"{out}/deliveries", ["idempotency_key"])
    nodes, workflows = merge_advance(t.workflow_job_nodes, t.workflow_jobs, advanced, as_of)
    started = (events.filter(F.col("event") == "started")
               .select(F.col("workflow_job_id").alias("id"), F.lit(True).alias("_started")))
    decided = (events.filter(F.col("event").isin("timeout", "approved", "denied"))
               .select(F.col("subject_id").alias("id"), F.lit(True).alias("_notified")))
    workflows = (workflows.join(started, "id", "left")
                 .withColumn("started_notified", F.col("started_notified") | F.coalesce("_started", F.lit(False)))
                 .drop("_started"))
    nodes = (nodes.join(decided, "id", "left")
             .withColumn("outcome_notified", F.col("outcome_notified") | F.coalesce("_notified", F.lit(False)))
             .drop("_notified"))
    # The snapshot with flags set is replaced on a rerun; the ledgers only grow.
    nodes.write.mode("overwrite").parquet(f"{out}/workflow_job_nodes.parquet")
    workflows.write.mode("overwrite").parquet(f"{out}/workflow_jobs.parquet")
    return appended.select("idempotency_key", "notification_policy_id", "event", "occurrence_id", "subject_id")


def audit_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every claim attempt labelled claimed, replay or conflict."""
    return claims.audit_claims(Tables(spark, tables_dir).execution_runs)


AUDIT_CLAIMS_SQL = """
WITH a AS (SELECT r.id AS run_id, r.dispatch_id AS rd, r.secrets_credential_id AS sc,
                  r.secrets_credential_version AS sv, unnest(r.claim_attempts) AS a FROM execution_runs r),
b AS (SELECT run_id, rd, sc, sv, a.attempt_id AS attempt_id, a.dispatch_id AS ad, a.executor_identity AS ai, a.ts AS ts,
             coalesce(a.dispatch_id, '') <> '' AND coalesce(a.executor_identity, '') <> '' AS wf,
             coalesce(a.dispatch_id, '') <> '' AND coalesce(a.executor_identity, '') <> ''
               AND rd IS NOT NULL AND a.dispatch_id = rd AS m,
             sc IS NULL OR coalesce(sv > 0, false) AS usable FROM a),
c AS (SELECT run_id, arg_min(attempt_id, (ts, attempt_id)) AS cid, arg_min(ai, (ts, attempt_id)) AS cident,
             min((ts, attempt_id)) AS ck
      FROM b WHERE m AND usable GROUP BY 1)
SELECT b.attempt_id, b.run_id,
       CASE WHEN NOT b.wf OR NOT b.m THEN 'conflict'
            WHEN c.ck IS NOT NULL AND c.ck < (b.ts, b.attempt_id) AND b.ai = c.cident THEN 'replay'
            WHEN c.ck IS NOT NULL AND c.ck < (b.ts, b.attempt_id) THEN 'conflict'
            WHEN c.cid = b.attempt_id THEN 'claimed' ELSE 'conflict' END AS verdict,
       CASE WHEN b.m AND c.cid = b.attempt_id AND b.sc IS NOT NULL THEN b.ts + INTERVAL 24 HOUR END AS expires_at
FROM b LEFT JOIN c ON c.run_id = b.run_id
"""


def retention_sweep(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                    days: int = retention.DEFAULT_DAYS) -> DataFrame:
    """Expired jobs and every row depending on them; deletes nothing."""
    t = Tables(spark, tables_dir)
    return retention.retention_sweep(t.unified_jobs, t.execution_runs, t.job_events, t.execution_outbox, as_of, days)


# Intervals in hours are exact elapsed time in any session time zone (days are not).
RETENTION_SWEEP_SQL = f"""
WITH x AS (SELECT id AS job_id FROM unified_jobs
           WHERE status IN ('successful', 'failed', 'canceled', 'error') AND finished_at IS NOT NULL
             AND finished_at < {AS_OF_SQL} - INTERVAL 2160 HOUR),
xr AS (SELECT r.id AS run_id, x.job_id FROM execution_runs r JOIN x ON x.job_id = r.unified_job_id)
SELECT 'unified_jobs' AS table_name, CAST(job_id AS VARCHAR) AS row_key, job_id FROM x
UNION ALL SELECT 'execution_runs', run_id, job_id FROM xr
UNION ALL SELECT DISTINCT 'job_events', e.execution_run_id || ':' || CAST(e.seq AS VARCHAR), xr.job_id
          FROM job_events e JOIN xr ON xr.run_id = e.execution_run_id
UNION ALL SELECT 'execution_outbox', CAST(o.id AS VARCHAR), xr.job_id
          FROM execution_outbox o JOIN xr ON xr.run_id = o.execution_run_id
"""


def retention_purge(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                    days: int = retention.DEFAULT_DAYS, out_dir: str | None = None) -> DataFrame:
    """Rewrite each history table without the purged rows; returns per-table counts.

    Survivor tables are written under ``out_dir`` with the input tables' names,
    so the folder can be used as the next snapshot.
    """
    checkpoint_dir(spark)
    t = Tables(spark, tables_dir)
    tables = {name: getattr(t, name) for name in ("unified_jobs", "execution_runs", "job_events", "execution_outbox")}
    expired = retention.expired_jobs(t.unified_jobs, as_of, days).checkpoint(eager=True)
    kept = retention.survivors(expired, *tables.values())
    out = out_dir or fresh_workspace(spark, "retention_purge")
    before = after = None
    for name, df in tables.items():
        kept[name].write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
        b = df.agg(F.count(F.lit(1)).alias("rows_before")).select(F.lit(name).alias("table_name"), "rows_before")
        a = (spark.read.parquet(f"{out}/{name}.parquet").agg(F.count(F.lit(1)).alias("rows_after"))
             .select(F.lit(name).alias("table_name"), "rows_after"))
        before = b if before is None else before.unionByName(b)
        after = a if after is None else after.unionByName(a)
    return before.join(after, "table_name").select(
        "table_name", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("purged"), "rows_after")
