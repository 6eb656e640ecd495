"""Jobs about run time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runlens.functions.time import DEFAULT_AS_OF
from runlens.operators import usage
from runlens.sources.tables import Tables


def organization_usage(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run time that each organization used per day, to charge the cost of the service to those who cause it."""
    t = Tables(spark, tables_dir)
    return usage.organization_usage(t.execution_runs, t.unified_jobs, as_of)


ORGANIZATION_USAGE_SQL = """
WITH r AS (SELECT unified_job_id, timezone('UTC', started_at) AS a,
                  timezone('UTC', coalesce(finished_at, CASE WHEN state IN ('running', 'reconciling')
                                                             THEN TIMESTAMPTZ '2024-01-31 00:00:00+00' END)) AS b
           FROM execution_runs),
d AS (SELECT *, unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)) AS day FROM r WHERE b > a),
s AS (SELECT CAST(day AS DATE) AS day, j.organization_id,
             epoch_us(least(b, day + INTERVAL 1 DAY)) - epoch_us(greatest(a, day)) AS us
      FROM d LEFT JOIN unified_jobs j ON j.id = d.unified_job_id),
g AS (SELECT day, organization_id, count(*) AS runs, sum(us) AS us FROM s WHERE us > 0 GROUP BY ALL)
SELECT day, organization_id, runs, us / 1e6 AS seconds, us / sum(us) OVER (PARTITION BY day) AS share FROM g
"""


def duration_shifts(spark: SparkSession, tables_dir: str, min_runs: int = 10) -> DataFrame:
    """When each template's runs became lastingly slower or faster, to find the change that caused it."""
    t = Tables(spark, tables_dir)
    return usage.duration_shifts(t.execution_runs, t.unified_jobs, min_runs)


DURATION_SHIFTS_SQL = """
WITH r AS (SELECT j.unified_job_template_id AS template_id, r.id, r.started_at,
                  (epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1e6 AS x
           FROM execution_runs r JOIN unified_jobs j ON j.id = r.unified_job_id
           WHERE r.state = 'successful' AND r.started_at IS NOT NULL AND r.finished_at IS NOT NULL
             AND j.unified_job_template_id IS NOT NULL),
w AS (SELECT *, count(*) OVER t AS n, var_pop(x) OVER t AS v, row_number() OVER o - 1 AS k,
             avg(x) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_seconds,
             avg(x) OVER (o ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS after_seconds
      FROM r WINDOW t AS (PARTITION BY template_id), o AS (PARTITION BY template_id ORDER BY started_at, id)),
g AS (SELECT *, k * (n - k) / n * (before_seconds - after_seconds) ** 2 AS gain FROM w
      WHERE k >= 10 AND n - k >= 10 AND v > 0),
b AS (SELECT * FROM g QUALIFY gain >= max(gain) OVER (PARTITION BY template_id) * (1 - 1e-9))
SELECT template_id, n AS runs, started_at AS shifted_at, id AS first_run_id, before_seconds, after_seconds,
       gain / (v * n) AS explained
FROM b QUALIFY row_number() OVER (PARTITION BY template_id ORDER BY k) = 1
"""
