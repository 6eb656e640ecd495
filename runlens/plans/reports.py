"""Reporting jobs over the job, run and event history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runlens.functions.time import DEFAULT_AS_OF
from runlens.operators import reports, risk
from runlens.plans.outbox import LATENCY_BOUNDS, histogram_sql
from runlens.sources.tables import Tables

AS_OF_SQL = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative histogram of finished job durations per template."""
    return reports.duration_histogram(Tables(spark, tables_dir).unified_jobs)


DURATION_HISTOGRAM_SQL = histogram_sql(
    "SELECT unified_job_template_id AS template_id, (epoch_us(finished_at) - epoch_us(created_at)) / 1e6 AS v "
    "FROM unified_jobs WHERE finished_at IS NOT NULL", "template_id", "v",
    LATENCY_BOUNDS[:-1] + ["30", "60", "300", "900", "3600", "'inf'"])


def template_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launches, outcomes, failure rate and mean duration per job template."""
    return reports.template_run_stats(Tables(spark, tables_dir).unified_jobs)


TEMPLATE_RUN_STATS_SQL = """
SELECT unified_job_template_id AS template_id, count(*) AS jobs,
       count(*) FILTER (WHERE status = 'successful') AS successful,
       count(*) FILTER (WHERE status IN ('failed', 'error')) AS failed,
       count(*) FILTER (WHERE status = 'canceled') AS canceled,
       count(*) FILTER (WHERE finished_at IS NOT NULL) AS finished,
       CASE WHEN count(*) FILTER (WHERE status IN ('successful', 'failed', 'error')) > 0
            THEN (count(*) FILTER (WHERE status IN ('failed', 'error')))::DOUBLE
                 / count(*) FILTER (WHERE status IN ('successful', 'failed', 'error')) END AS failure_rate,
       avg((epoch_us(finished_at) - epoch_us(created_at)) / 1e6) AS mean_seconds
FROM unified_jobs GROUP BY 1
"""


def top_failing_templates(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The ten templates with the most failed or errored jobs in the last seven days."""
    t = Tables(spark, tables_dir)
    return reports.top_failing_templates(t.unified_jobs, t.job_templates, as_of)


# Intervals in hours are exact elapsed time in any session time zone (days are not).
TOP_FAILING_TEMPLATES_SQL = f"""
WITH c AS (SELECT unified_job_template_id AS template_id, count(*) AS failures FROM unified_jobs
           WHERE status IN ('failed', 'error') AND unified_job_template_id IS NOT NULL
             AND created_at >= {AS_OF_SQL} - INTERVAL 168 HOUR AND created_at < {AS_OF_SQL}
           GROUP BY 1 ORDER BY failures DESC, template_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY failures DESC, template_id) AS INTEGER) AS rank,
       c.template_id, t.name, c.failures
FROM c LEFT JOIN job_templates t ON t.id = c.template_id
"""


def daily_job_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs created per UTC day, organization and status."""
    return reports.daily_job_counts(Tables(spark, tables_dir).unified_jobs)


DAILY_JOB_COUNTS_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, organization_id, status, count(*) AS jobs,
       count(current_run_id) AS with_run
FROM unified_jobs GROUP BY 1, 2, 3
"""


def org_activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job counts by organization and launch type with subtotals and a grand total."""
    return reports.org_activity_rollup(Tables(spark, tables_dir).unified_jobs)


ORG_ACTIVITY_ROLLUP_SQL = """
SELECT organization_id, launch_type, CAST(grouping(organization_id) + grouping(launch_type) AS INTEGER) AS level,
       count(*) AS jobs, count(*) FILTER (WHERE status IN ('failed', 'error')) AS failed
FROM unified_jobs GROUP BY ROLLUP (organization_id, launch_type)
"""


def job_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs that needed more than one run."""
    t = Tables(spark, tables_dir)
    return reports.job_retry_report(t.unified_jobs, t.execution_runs)


JOB_RETRY_REPORT_SQL = """
WITH p AS (SELECT unified_job_id, count(*) AS runs, count(*) FILTER (WHERE state = 'lost') AS lost
           FROM execution_runs GROUP BY 1 HAVING count(*) >= 2)
SELECT j.id AS job_id, j.status, p.runs, p.lost, c.state AS current_state
FROM p JOIN unified_jobs j ON j.id = p.unified_job_id
LEFT JOIN execution_runs c ON c.id = j.current_run_id
"""


def run_job_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs contradicting their current run, and runs without a job."""
    t = Tables(spark, tables_dir)
    return reports.run_job_consistency(t.unified_jobs, t.execution_runs)


RUN_JOB_CONSISTENCY_SQL = """
SELECT CASE WHEN r.id IS NULL THEN 'missing_run' ELSE 'state_mismatch' END AS kind,
       j.id AS job_id, j.current_run_id AS run_id, j.status AS job_status, r.state AS run_state
FROM unified_jobs j LEFT JOIN execution_runs r ON r.id = j.current_run_id
WHERE j.current_run_id IS NOT NULL AND (r.id IS NULL OR NOT coalesce(
      (j.status = 'successful' AND r.state IN ('successful'))
   OR (j.status = 'failed' AND r.state IN ('failed', 'lost'))
   OR (j.status = 'error' AND r.state IN ('lost', 'failed'))
   OR (j.status = 'canceled' AND r.state IN ('canceled'))
   OR (j.status = 'running' AND r.state IN ('running', 'reconciling'))
   OR (j.status IN ('queued', 'pending') AND r.state IN ('pending', 'running', 'reconciling'))
   OR j.status NOT IN ('successful', 'failed', 'error', 'canceled', 'running', 'queued', 'pending'), false))
UNION ALL
SELECT 'orphan_run', r.unified_job_id, r.id, NULL, r.state FROM execution_runs r
WHERE NOT EXISTS (SELECT 1 FROM unified_jobs j WHERE j.id = r.unified_job_id)
"""


def template_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of run durations per job template."""
    t = Tables(spark, tables_dir)
    return reports.template_duration_quantiles(t.execution_runs, t.unified_jobs)


def queue_wait_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of queue wait per organization."""
    t = Tables(spark, tables_dir)
    return reports.queue_wait_quantiles(t.unified_jobs, t.execution_runs)


def distinct_hosts_per_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct target hosts per job template."""
    t = Tables(spark, tables_dir)
    return reports.distinct_hosts_per_template(t.job_events, t.unified_jobs)


DISTINCT_HOSTS_PER_TEMPLATE_SQL = """
SELECT j.unified_job_template_id AS template_id, count(DISTINCT lower(trim(e.host_name))) AS hosts
FROM job_events e JOIN unified_jobs j ON j.id = e.unified_job_id
WHERE e.host_name IS NOT NULL AND j.unified_job_template_id IS NOT NULL
GROUP BY 1
"""


def silent_run_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose event count is far from what their template usually produces."""
    t = Tables(spark, tables_dir)
    return reports.silent_run_anomalies(t.job_events, t.execution_runs, t.unified_jobs)


SILENT_RUN_ANOMALIES_SQL = """
WITH c AS (SELECT execution_run_id, count(DISTINCT seq) AS events FROM job_events GROUP BY 1),
s AS (SELECT r.id AS run_id, j.unified_job_template_id AS template_id, coalesce(c.events, 0) AS events
      FROM execution_runs r JOIN unified_jobs j ON j.id = r.unified_job_id
      LEFT JOIN c ON c.execution_run_id = r.id
      WHERE r.finished_at IS NOT NULL AND j.unified_job_template_id IS NOT NULL),
g AS (SELECT template_id, count(*) AS n, avg(events) AS mean, stddev_pop(events) AS sd FROM s GROUP BY 1)
SELECT s.run_id, s.template_id, s.events, (s.events - g.mean) / g.sd AS z
FROM s JOIN g USING (template_id)
WHERE g.n >= 5 AND g.sd > 0 AND abs(s.events - g.mean) > 3 * g.sd
"""


def inventory_host_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host counts per inventory and host names repeated regardless of case."""
    return reports.inventory_host_summary(Tables(spark, tables_dir).inventories)


INVENTORY_HOST_SUMMARY_SQL = """
WITH c AS (SELECT id, count(*) AS case_clashes FROM (
             SELECT id, lower(trim(h.name)) AS norm FROM (SELECT id, unnest(hosts) AS h FROM inventories)
             WHERE h.name IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1)
SELECT i.id AS inventory_id, len(i.hosts) AS hosts,
       len(list_filter(i.hosts, lambda h: coalesce(h.enabled, false))) AS enabled,
       len(list_filter(i.hosts, lambda h: coalesce(h.is_runner_host, false))) AS runners,
       len(list_filter(i.hosts, lambda h: coalesce(h.enabled AND h.is_runner_host, false))) AS enabled_runners,
       coalesce(c.case_clashes, 0) AS case_clashes, len(i.sources) AS sources
FROM inventories i LEFT JOIN c ON c.id = i.id
"""


def credential_grant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per credential: runs, grants left open and invalid managed versions."""
    t = Tables(spark, tables_dir)
    return reports.credential_grant_audit(t.execution_runs, t.credentials)


CREDENTIAL_GRANT_AUDIT_SQL = """
SELECT r.credential_id, count(*) AS runs,
       count(*) FILTER (WHERE r.state IN ('successful', 'failed', 'canceled')
                        AND r.credential_binding_created_at IS NOT NULL
                        AND r.credential_binding_canceled_at IS NULL AND r.dispatch_id IS NOT NULL) AS open_bindings,
       count(*) FILTER (WHERE r.secrets_credential_id IS NOT NULL
                        AND (r.secrets_credential_version IS NULL OR r.secrets_credential_version <= 0)) AS bad_version,
       bool_or(c.id IS NOT NULL) AS known
FROM execution_runs r LEFT JOIN credentials c ON c.id = r.credential_id
WHERE r.credential_id IS NOT NULL GROUP BY 1
"""


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reference from jobs, templates, runs, schedules and triggers to a missing row."""
    return reports.dangling_references(Tables(spark, tables_dir))


def _missing_sql(table: str, column: str, keys: str) -> str:
    return (f"SELECT '{table}' AS source_table, '{column}' AS \"column\", {column} AS missing_id FROM {table} "
            f"WHERE {column} IS NOT NULL AND {column} NOT IN ({keys})")


_TEMPLATES = "SELECT id FROM job_templates"
_SOURCES = "SELECT s.id FROM (SELECT unnest(sources) AS s FROM inventories) WHERE s.id IS NOT NULL"

DANGLING_REFERENCES_SQL = "SELECT source_table, \"column\", missing_id, count(*) AS refs FROM (" + " UNION ALL ".join([
    _missing_sql("unified_jobs", "unified_job_template_id", _TEMPLATES),
    _missing_sql("job_templates", "inventory_id", "SELECT id FROM inventories"),
    _missing_sql("job_templates", "credential_id", "SELECT id FROM credentials"),
    _missing_sql("execution_runs", "unified_job_id", "SELECT id FROM unified_jobs"),
    _missing_sql("execution_runs", "credential_id", "SELECT id FROM credentials"),
    _missing_sql("schedules", "unified_job_template_id", _TEMPLATES),
    _missing_sql("schedules", "workflow_template_id", _TEMPLATES),
    _missing_sql("schedules", "inventory_source_id", _SOURCES),
    _missing_sql("schedules", "actor_user_id", "SELECT id FROM principals WHERE kind = 'user'"),
    _missing_sql("event_triggers", "source_ujt_id", _TEMPLATES),
    _missing_sql("event_triggers", "workflow_template_id", _TEMPLATES),
    _missing_sql("event_triggers", "unified_job_template_id", _TEMPLATES),
]) + ") GROUP BY 1, 2, 3"


def job_failure_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live jobs scored with their chance of failing, learned from finished jobs."""
    t = Tables(spark, tables_dir)
    return risk.score_live_jobs(t.unified_jobs, t.execution_runs, t.job_events)
