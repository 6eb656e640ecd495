"""Handing an organization its own part of the history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators.ownership import OWNER, owned_tables
from runlens.plans.workspace import fresh_workspace
from runlens.sources.tables import SCHEMAS, Tables


def split_history_by_organization(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every table's rows per organization and count them; a rerun replaces them.

    Rows are dealt by organization and first column within sampled ranges, so
    that a large organization spreads over many tasks and a small one lies in
    few files. ``organization_table`` reads one organization's part alone.
    """
    out = out_dir or fresh_workspace(spark, "split_history_by_organization")
    counts = []
    for name, rows in owned_tables(lambda table: getattr(Tables(spark, tables_dir), table)).items():
        (rows.repartitionByRange(OWNER, rows.columns[0]).write.mode("overwrite").partitionBy(OWNER)
         .parquet(f"{out}/{name}"))
        counts.append(_stored(spark, out, name).groupBy(F.col(OWNER).alias("organization_id"))
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .select("organization_id", F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def _stored(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return spark.read.schema(f"{SCHEMAS[name]}, {OWNER} BIGINT").parquet(f"{out_dir}/{name}")


def organization_table(spark: SparkSession, out_dir: str, name: str, organization_id: int | None) -> DataFrame:
    """One organization's rows of a table, or those without an organization; only their files are read."""
    return _stored(spark, out_dir, name).filter(F.col(OWNER).eqNullSafe(F.lit(organization_id))).drop(OWNER)


SPLIT_HISTORY_SQL = """
WITH runs AS (SELECT r.id, j.organization_id AS o FROM execution_runs r LEFT JOIN unified_jobs j ON j.id = r.unified_job_id),
workflows AS (SELECT w.id, t.organization_id AS o FROM workflow_jobs w LEFT JOIN job_templates t ON t.id = w.workflow_template_id),
nodes AS (SELECT n.id, w.o FROM workflow_job_nodes n LEFT JOIN workflows w ON w.id = n.workflow_job_id),
parts AS (
  SELECT 'unified_jobs' AS table_name, organization_id AS o FROM unified_jobs
  UNION ALL SELECT 'job_templates', organization_id FROM job_templates
  UNION ALL SELECT 'inventories', organization_id FROM inventories
  UNION ALL SELECT 'credentials', organization_id FROM credentials
  UNION ALL SELECT 'execution_runs', o FROM runs
  UNION ALL SELECT 'job_events', j.organization_id FROM job_events e LEFT JOIN unified_jobs j ON j.id = e.unified_job_id
  UNION ALL SELECT 'trigger_launches', j.organization_id FROM trigger_launches l LEFT JOIN unified_jobs j ON j.id = l.unified_job_id
  UNION ALL SELECT 'execution_outbox', runs.o FROM execution_outbox x LEFT JOIN runs ON runs.id = x.execution_run_id
  UNION ALL SELECT 'workflow_jobs', o FROM workflows
  UNION ALL SELECT 'workflow_job_nodes', o FROM nodes
  UNION ALL SELECT 'workflow_node_times', nodes.o FROM workflow_node_times t LEFT JOIN nodes ON nodes.id = t.node_id)
SELECT o AS organization_id, table_name, count(*) AS row_count FROM parts GROUP BY ALL
"""
