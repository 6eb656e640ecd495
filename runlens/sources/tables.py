"""Declared schemas of the history tables and a typed Parquet reader.

Schemas are declared, never inferred, so a scan reads only the columns a job
touches (column pruning) and filters reach the Parquet reader (pushdown).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    # Facts: grow with the history.
    "unified_jobs": (
        "id BIGINT, name STRING, unified_job_template_id BIGINT, organization_id BIGINT, "
        "status STRING, launch_type STRING, job_args STRING, current_run_id STRING, "
        "cancel_requested BOOLEAN, created_at TIMESTAMP, finished_at TIMESTAMP"),
    "execution_runs": (
        "id STRING, unified_job_id BIGINT, state STRING, dispatch_id STRING, runner_host_id BIGINT, "
        "started_at TIMESTAMP, last_heartbeat_at TIMESTAMP, reconcile_after TIMESTAMP, "
        "finished_at TIMESTAMP, last_event_seq BIGINT, credential_id BIGINT, "
        "secrets_credential_id STRING, secrets_credential_version BIGINT, executor_identity STRING, "
        "credential_binding_created_at TIMESTAMP, credential_binding_canceled_at TIMESTAMP, "
        "credential_binding_cancel_reason STRING, "
        "claim_attempts ARRAY<STRUCT<attempt_id: BIGINT, dispatch_id: STRING, "
        "executor_identity: STRING, ts: TIMESTAMP>>"),
    "job_events": (
        "execution_run_id STRING, unified_job_id BIGINT, seq BIGINT, event_type STRING, "
        "ts TIMESTAMP, received_at TIMESTAMP, host_name STRING, stdout STRING"),
    "execution_outbox": (
        "id BIGINT, channel STRING, execution_run_id STRING, event_type STRING, payload STRING, "
        "status STRING, created_at TIMESTAMP, sent_at TIMESTAMP, attempts INT"),
    "workflow_jobs": (
        "id BIGINT, workflow_template_id BIGINT, name STRING, status STRING, launch_args STRING, "
        "approval_team_id BIGINT, started_notified BOOLEAN, created_at TIMESTAMP, "
        "finished_at TIMESTAMP"),
    "workflow_job_nodes": (
        "id BIGINT, workflow_job_id BIGINT, node_key STRING, node_type STRING, name STRING, "
        "status STRING, job_template_id BIGINT, unified_job_id BIGINT, "
        "approval_timeout_seconds INT, approval_timeout_action STRING, awaiting_since TIMESTAMP, "
        "timed_out BOOLEAN, outcome_notified BOOLEAN, webhook_url STRING, "
        "edges ARRAY<STRUCT<child_key: STRING, edge_type: STRING>>"),
    "workflow_node_times": "node_id BIGINT, started_at TIMESTAMP, finished_at TIMESTAMP",
    "trigger_launches": "unified_job_id BIGINT, trigger_id BIGINT, source_job_id BIGINT",
    # Dimensions and rules: small, grow only with the installation.
    "job_templates": (
        "id BIGINT, kind STRING, name STRING, organization_id BIGINT, inventory_id BIGINT, "
        "project_id BIGINT, scm_url STRING, scm_branch STRING, playbook STRING, "
        "credential_id BIGINT, execution_pack_id BIGINT, execution_pack_name STRING, forks INT, "
        "verbosity INT, extra_vars STRING, job_limit STRING, use_fact_cache BOOLEAN, "
        "notification_policies ARRAY<STRUCT<policy_id: BIGINT, team_id: BIGINT, event: STRING, "
        "notification_template_id: BIGINT, target_name: STRING, target_type: STRING>>"),
    "inventories": (
        "id BIGINT, organization_id BIGINT, name STRING, "
        "hosts ARRAY<STRUCT<id: BIGINT, name: STRING, enabled: BOOLEAN, is_runner_host: BOOLEAN>>, "
        "sources ARRAY<STRUCT<id: BIGINT, source: STRING, source_kind: STRING, "
        "credential_id: BIGINT>>"),
    "credentials": (
        "id BIGINT, organization_id BIGINT, name STRING, kind STRING, inputs STRING, "
        "secrets_service_id STRING, secrets_service_version BIGINT, "
        "galaxy_links ARRAY<STRUCT<link_id: BIGINT, organization_id: BIGINT, position: INT>>"),
    "principals": (
        "id BIGINT, kind STRING, name STRING, is_superuser BOOLEAN, team_ids ARRAY<BIGINT>, "
        "grants ARRAY<STRUCT<role_id: BIGINT, content_type: STRING, object_id: BIGINT, "
        "codename: STRING>>"),
    "schedules": (
        "id BIGINT, name STRING, enabled BOOLEAN, next_run TIMESTAMP, rrule STRING, "
        "extra_vars STRING, workflow_template_id BIGINT, unified_job_template_id BIGINT, "
        "inventory_source_id BIGINT, actor_user_id BIGINT, modified_at TIMESTAMP"),
    "event_triggers": (
        "id BIGINT, name STRING, enabled BOOLEAN, event_type STRING, source_ujt_id BIGINT, "
        "workflow_template_id BIGINT, unified_job_template_id BIGINT, created_at TIMESTAMP"),
    "runner_hosts": "id BIGINT, capacity INT, enabled BOOLEAN",
}
CATALOG = "catalog:"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one history table with its declared schema.

    ``base_dir`` is a folder of Parquet tables, or ``catalog:<database>`` for
    tables of the session's catalog.
    """
    if base_dir.startswith(CATALOG):
        declared = StructType.fromDDL(SCHEMAS[name])
        table = spark.table(f"{base_dir.removeprefix(CATALOG)}.{name}")
        return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the history tables of one folder or database: ``Tables(spark, d).unified_jobs``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)
