"""Routing workflow lifecycle events to notification policies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Events about approval gates; their policies must name the workflow's approval team.
NODE_EVENTS = ["approval", "approved", "denied", "timeout"]
MAX_KEY = 255
MAX_TARGET_TYPE = 64

DELIVERY_COLUMNS = [
    "idempotency_key", "organization_id", "team_id", "notification_policy_id", "notification_template_id",
    "target_name", "target_type", "resource_type", "resource_id", "event", "occurrence_type",
    "occurrence_id", "subject_id", "subject_name", "subject_kind", "reject_reason"]


def route_notifications(events: DataFrame, workflows: DataFrame, templates: DataFrame) -> DataFrame:
    """One keyed delivery row per (event, matching policy of the workflow's template).

    ``events`` is the detailed lifecycle event table. Team-scoped events need
    the policy's team to be the workflow's approval team (a NULL team matches
    nothing); the others need a policy without team. Overlong target types
    are kept with a ``reject_reason``.
    """
    wf = workflows.select(F.col("id").alias("workflow_job_id"),
                          F.col("workflow_template_id").alias("resource_id"), "approval_team_id")
    policies = templates.select(F.col("id").alias("_template_id"), "organization_id",
                                F.explode("notification_policies").alias("p"))
    scoped = F.col("event").isin(*NODE_EVENTS)
    team_ok = F.when(scoped, F.col("p.team_id") == F.col("approval_team_id")).otherwise(F.col("p.team_id").isNull())
    joined = (events.join(wf, "workflow_job_id")
              .join(policies, (F.col("resource_id") == F.col("_template_id")) & (F.col("p.event") == F.col("event")))
              .filter(F.coalesce(team_ok, F.lit(False))))
    key = F.concat(F.lit("workflow:"), F.col("occurrence_type"), F.lit(":"), F.col("occurrence_id"), F.lit(":"),
                   F.col("event"), F.lit(":policy:"), F.col("p.policy_id").cast("string"))
    return joined.select(
        F.substring(key, 1, MAX_KEY).alias("idempotency_key"), "organization_id",
        F.col("p.team_id").alias("team_id"), F.col("p.policy_id").alias("notification_policy_id"),
        F.col("p.notification_template_id").alias("notification_template_id"),
        F.col("p.target_name").alias("target_name"), F.col("p.target_type").alias("target_type"),
        F.lit("workflow_template").alias("resource_type"), "resource_id", "event", "occurrence_type",
        F.substring("occurrence_id", 1, MAX_KEY).alias("occurrence_id"), "subject_id",
        F.substring("subject_name", 1, MAX_KEY).alias("subject_name"), "subject_kind",
        F.when(F.length(F.col("p.target_type")) > MAX_TARGET_TYPE, "target_type_too_long").alias("reject_reason"))
