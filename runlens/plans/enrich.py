"""Enrichment jobs: manifests, parameters, hosts, content servers and request envelopes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.time import DEFAULT_AS_OF
from runlens.operators import enrich
from runlens.plans.workspace import fresh_workspace
from runlens.sources.tables import Tables


def validate_job_args(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs whose launch arguments cannot be used, with the reason."""
    return enrich.validate_job_args(Tables(spark, tables_dir).unified_jobs)


def _jtype_ok(doc: str, field: str, types: str) -> str:
    return f"coalesce(json_type({doc}, '$.\"{field}\"') IN ({types}, 'NULL'), true)"


VALIDATE_JOB_ARGS_SQL = f"""
SELECT id AS job_id,
       CASE WHEN job_args IS NULL THEN 'null'
            WHEN trim(job_args) = '' THEN 'empty'
            WHEN NOT coalesce(json_valid(job_args), false) OR json_type(job_args) <> 'OBJECT' THEN 'malformed'
            WHEN NOT ({_jtype_ok('job_args', 'extra_vars', "'OBJECT'")}
                      AND {_jtype_ok('job_args', 'limit', "'VARCHAR'")}
                      AND {_jtype_ok('job_args', 'inventory_source_id', "'UBIGINT', 'BIGINT'")}
                      AND {_jtype_ok('job_args', 'inventory_preview', "'BOOLEAN'")}) THEN 'bad_type'
       END AS reason
FROM unified_jobs
WHERE job_args IS NULL OR trim(job_args) = '' OR NOT coalesce(json_valid(job_args), false)
   OR json_type(job_args) <> 'OBJECT'
   OR NOT ({_jtype_ok('job_args', 'extra_vars', "'OBJECT'")}
           AND {_jtype_ok('job_args', 'limit', "'VARCHAR'")}
           AND {_jtype_ok('job_args', 'inventory_source_id', "'UBIGINT', 'BIGINT'")}
           AND {_jtype_ok('job_args', 'inventory_preview', "'BOOLEAN'")})
"""


def preferred_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The runner host of every inventory."""
    return enrich.preferred_hosts(Tables(spark, tables_dir).inventories)


PREFERRED_HOSTS_SQL = """
WITH h AS (SELECT id AS inventory_id, unnest(hosts) AS h FROM inventories),
e AS (SELECT inventory_id, h.id AS host_id, h.name AS host_name, coalesce(h.is_runner_host, false) AS designated,
             row_number() OVER (PARTITION BY inventory_id
                                ORDER BY coalesce(h.is_runner_host, false) DESC, h.id) AS rn
      FROM h WHERE coalesce(h.enabled, false) AND h.id IS NOT NULL)
SELECT inventory_id, host_id, host_name, designated FROM e WHERE rn = 1
"""


def effective_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variables and host limit in force for every job, schedule and job node launch."""
    t = Tables(spark, tables_dir)
    return enrich.effective_params(t.unified_jobs, t.schedules, t.workflow_jobs, t.workflow_job_nodes,
                                   t.job_templates)


def job_manifests(spark: SparkSession, tables_dir: str, pending_only: bool = True,
                  managed_credentials: bool = False) -> DataFrame:
    """Each eligible template job's execution manifest, or why it is rejected."""
    t = Tables(spark, tables_dir)
    return enrich.job_manifests(t.unified_jobs, t.job_templates, t.inventories, t.credentials,
                                pending_only=pending_only, managed_credentials=managed_credentials)


def sync_manifests(spark: SparkSession, tables_dir: str, pending_only: bool = True,
                   managed_credentials: bool = False) -> DataFrame:
    """Inventory sync manifests for eligible jobs that name an inventory source."""
    t = Tables(spark, tables_dir)
    return enrich.sync_manifests(t.unified_jobs, t.inventories, t.credentials,
                                 pending_only=pending_only, managed_credentials=managed_credentials)


SYNC_MANIFESTS_SQL = """
WITH j AS (
  SELECT id AS job_id, TRY_CAST(job_args ->> '$.inventory_source_id' AS BIGINT) AS sid,
         CASE WHEN json_type(job_args, '$.inventory_preview') = 'BOOLEAN'
              THEN CAST(job_args ->> '$.inventory_preview' AS BOOLEAN) ELSE false END AS preview
  FROM unified_jobs
  WHERE status = 'pending' AND NOT cancel_requested AND current_run_id IS NULL
    AND coalesce(json_valid(job_args), false) AND json_type(job_args) = 'OBJECT'
    AND json_type(job_args, '$.inventory_source_id') IN ('UBIGINT', 'BIGINT')),
s AS (SELECT s.id AS source_id, arg_min(s.source, i.id) AS source, arg_min(s.source_kind, i.id) AS source_kind,
             min(i.id) AS sync_inventory_id, arg_min(s.credential_id, i.id) AS credential_id
      FROM (SELECT id, unnest(sources) AS s FROM inventories) i GROUP BY 1)
SELECT j.job_id, CASE WHEN s.source_id IS NULL THEN 'unknown_source' END AS reject_reason,
       s.source_id, s.source, s.source_kind, s.sync_inventory_id, s.credential_id,
       CASE WHEN s.source_id IS NOT NULL THEN j.preview END AS preview
FROM j LEFT JOIN s ON s.source_id = j.sid
WHERE j.sid > 0
"""


def content_servers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per organization, its ordered list of valid content servers."""
    return enrich.content_servers(Tables(spark, tables_dir).credentials)


CONTENT_SERVERS_SQL = """
WITH c AS (
  SELECT id AS credential_id, name, inputs ->> '$.url' AS url, inputs ->> '$.auth_url' AS auth_url,
         inputs ->> '$.token' AS token, unnest(galaxy_links) AS l
  FROM credentials
  WHERE coalesce(json_valid(inputs), false) AND json_type(inputs) = 'OBJECT'
    AND json_type(inputs, '$.url') = 'VARCHAR' AND inputs ->> '$.url' <> ''
    AND coalesce(json_type(inputs, '$.auth_url') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(inputs, '$.token') IN ('VARCHAR', 'NULL'), true)),
n AS (SELECT *, regexp_replace(regexp_replace(lower(replace(name, 'İ', 'i')), '[^a-z0-9]', '_', 'g'),
                               '^_+|_+$', '', 'g') AS slug FROM c WHERE l.organization_id IS NOT NULL)
SELECT l.organization_id AS organization_id,
       CAST(row_number() OVER (PARTITION BY l.organization_id ORDER BY l.position NULLS LAST,
                                l.link_id NULLS LAST) AS INTEGER) AS rank,
       credential_id, CASE WHEN coalesce(slug, '') = '' THEN 'galaxy' ELSE slug END AS name, url, auth_url, token
FROM n
"""


def export_execution_requests(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                              out_dir: str | None = None) -> DataFrame:
    """One versioned request envelope per dispatchable run, written as JSON lines.

    Manifests are built for all pending jobs (their runs already exist, so the
    "no run yet" eligibility rule does not apply here).
    """
    t = Tables(spark, tables_dir)
    jobs = t.unified_jobs.filter((F.col("status") == "pending") & ~F.col("cancel_requested"))
    job_manifest = enrich.job_manifests(jobs, t.job_templates, t.inventories, t.credentials, pending_only=False)
    sync_manifest = enrich.sync_manifests(jobs, t.inventories, t.credentials, pending_only=False)
    envelopes = enrich.request_envelopes(t.execution_runs, jobs, job_manifest, sync_manifest, as_of)
    out = out_dir or fresh_workspace(spark, "export_execution_requests")
    envelopes.write.mode("errorifexists").json(f"{out}/requests")
    return spark.read.schema(envelopes.schema).json(f"{out}/requests")
