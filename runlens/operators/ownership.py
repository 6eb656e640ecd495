"""Which organization each row of the history belongs to."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OWNER = "owner_id"


def _owners(rows: DataFrame, key: str = "id") -> DataFrame:
    """``key, owner_id`` with one row per key, so that no row that looks up its owner is doubled."""
    return rows.groupBy(F.col(key).alias("owned")).agg(F.min(OWNER).alias(OWNER))


def _through(rows: DataFrame, key: str, owners: DataFrame) -> DataFrame:
    """``rows`` with the owner of what ``key`` names; null where that is missing."""
    return rows.join(_owners(owners), rows[key] == F.col("owned"), "left").drop("owned")


def owned_tables(table: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """Each history table with a column ``owner_id``: the organization its rows belong to.

    ``table`` reads a table by name. Jobs, templates, inventories and credentials
    name their organization; all other rows go with the row they belong to.
    """
    own = {name: table(name).withColumn(OWNER, F.col("organization_id"))
           for name in ["unified_jobs", "job_templates", "inventories", "credentials"]}
    jobs = own["unified_jobs"].select("id", OWNER)
    for name in ["execution_runs", "job_events", "trigger_launches"]:
        own[name] = _through(table(name), "unified_job_id", jobs)
    own["execution_outbox"] = _through(table("execution_outbox"), "execution_run_id", own["execution_runs"].select("id", OWNER))
    own["workflow_jobs"] = _through(table("workflow_jobs"), "workflow_template_id", own["job_templates"].select("id", OWNER))
    own["workflow_job_nodes"] = _through(table("workflow_job_nodes"), "workflow_job_id", own["workflow_jobs"].select("id", OWNER))
    own["workflow_node_times"] = _through(table("workflow_node_times"), "node_id", own["workflow_job_nodes"].select("id", OWNER))
    return own
