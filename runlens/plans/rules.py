"""Trigger rule jobs: matches and the fires ledger."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import chains, rules
from runlens.plans.workspace import fresh_workspace
from runlens.sources.ledger import BATCH_COLUMN, append_new
from runlens.sources.tables import Tables


def match_triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enabled trigger rule paired with each finished job it matches."""
    t = Tables(spark, tables_dir)
    return rules.match_triggers(t.unified_jobs, t.event_triggers)


MATCH_TRIGGERS_SQL = """
SELECT t.id AS trigger_id, j.id AS source_job_id,
       CASE WHEN t.workflow_template_id IS NULL AND t.unified_job_template_id IS NOT NULL
            THEN t.name || ' (event: job ' || CAST(j.id AS VARCHAR) || ')' END AS launch_name,
       CASE WHEN t.workflow_template_id IS NOT NULL THEN 'workflow'
            WHEN t.unified_job_template_id IS NOT NULL THEN 'job' ELSE 'none' END AS target_kind,
       coalesce(t.workflow_template_id, t.unified_job_template_id) AS target_id
FROM event_triggers t JOIN unified_jobs j
  ON j.created_at > t.created_at
 AND (t.source_ujt_id IS NULL OR t.source_ujt_id = j.unified_job_template_id)
 AND ((t.event_type = 'job_succeeded' AND j.status = 'successful')
   OR (t.event_type = 'job_failed' AND j.status IN ('failed', 'error'))
   OR (t.event_type = 'job_finished' AND j.status IN ('successful', 'failed', 'error')))
WHERE t.enabled
"""


def record_fires(matches: DataFrame, ledger_path: str, requests_path: str,
                 batch_id: str | None = None, distinct: bool = False) -> DataFrame:
    """Append matches to the fires ledger and write launch requests for the new ones.

    ``distinct`` says that no pair comes twice in ``matches``, so that they need no shuffle.

    Each batch has a folder of requests of its own, so a replayed batch writes
    the same requests in the same place and no pair launches twice. Requests
    repeat most of their text, so they are stored compressed.
    """
    batch = batch_id or f"run-{uuid.uuid4().hex}"
    appended = append_new(matches, ledger_path, ["trigger_id", "source_job_id"], batch_id=batch,
                          group="source_job_id", distinct=distinct)
    rules.launch_requests(appended).write.mode("overwrite").json(f"{requests_path}/{BATCH_COLUMN}={batch}",
                                                                  compression="gzip")
    return appended


def trigger_fire_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Record matches in the fires ledger; each (trigger, job) pair lands once across reruns."""
    out = out_dir or fresh_workspace(spark, "trigger_fire_ledger")
    t = Tables(spark, tables_dir)
    return record_fires(rules.match_once(t.unified_jobs, t.event_triggers), f"{out}/fires", f"{out}/launch_requests",
                        distinct=True)


def trigger_chain_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each job launched by a trigger lies in its chain, and whether the chain loops."""
    t = Tables(spark, tables_dir)
    return chains.trigger_chains(t.trigger_launches, t.unified_jobs)


TRIGGER_CHAIN_DEPTH_SQL = """
WITH RECURSIVE
l AS (SELECT x.* FROM trigger_launches x JOIN unified_jobs j ON j.id = x.unified_job_id
      JOIN unified_jobs s ON s.id = x.source_job_id AND s.created_at < j.created_at),
c(job_id, trigger_id, depth, root, seen, loop) AS (
  SELECT unified_job_id, trigger_id, 1, source_job_id, [trigger_id], false FROM l
  WHERE source_job_id NOT IN (SELECT unified_job_id FROM l)
  UNION ALL
  SELECT l.unified_job_id, l.trigger_id, depth + 1, root, list_append(seen, l.trigger_id),
         list_contains(seen, l.trigger_id)
  FROM c JOIN l ON l.source_job_id = c.job_id)
SELECT job_id, trigger_id, depth, root AS root_job_id, loop FROM c
"""
