"""Jobs about the hosts that automation works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import hosts
from runlens.sources.tables import Tables


def host_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts that are neglected or out of reach: last contact and last success of every inventory host."""
    t = Tables(spark, tables_dir)
    return hosts.host_coverage(t.inventories, t.job_events)


_HOST_RESULTS_SQL = """
  SELECT execution_run_id, lower(trim(host_name)) AS host, event_type, ts
  FROM (SELECT * FROM job_events WHERE seq >= 1 AND trim(event_type) <> ''
        QUALIFY row_number() OVER (PARTITION BY execution_run_id, seq
                                   ORDER BY received_at, event_type, ts NULLS FIRST, host_name NULLS FIRST) = 1)
  WHERE trim(host_name) <> ''"""

HOST_COVERAGE_SQL = f"""
WITH e AS ({_HOST_RESULTS_SQL}),
h AS (SELECT id, unnest(hosts) AS h FROM inventories),
l AS (SELECT lower(trim(h.name)) AS host, count(DISTINCT id) AS inventories, bool_or(coalesce(h.enabled, false)) AS enabled
      FROM h WHERE trim(h.name) <> '' GROUP BY 1),
r AS (SELECT host, max(ts) FILTER (WHERE event_type <> 'runner_on_unreachable') AS last_reached,
             max(ts) FILTER (WHERE event_type IN ('runner_on_ok', 'runner_on_changed')) AS last_success,
             count(DISTINCT execution_run_id) AS runs
      FROM e WHERE event_type IN ('runner_on_ok', 'runner_on_changed', 'runner_on_failed', 'runner_on_unreachable')
      GROUP BY 1)
SELECT l.host, inventories, enabled, last_reached, last_success,
       (SELECT min(ts) FROM e WHERE e.host = l.host AND event_type = 'runner_on_unreachable'
          AND (r.last_reached IS NULL OR ts > r.last_reached)) AS unreachable_since, coalesce(runs, 0) AS runs
FROM l LEFT JOIN r ON r.host = l.host
"""


def credential_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which hosts to check after a credential leaked: everywhere it was used, and when."""
    t = Tables(spark, tables_dir)
    return hosts.credential_exposure(t.execution_runs, t.job_events)


CREDENTIAL_EXPOSURE_SQL = f"""
SELECT credential_id, host, count(DISTINCT e.execution_run_id) AS runs, min(ts) AS first_used, max(ts) AS last_used
FROM ({_HOST_RESULTS_SQL}) e JOIN execution_runs r ON r.id = e.execution_run_id
WHERE credential_id IS NOT NULL AND event_type IN ('runner_on_ok', 'runner_on_changed', 'runner_on_failed')
GROUP BY 1, 2
"""
