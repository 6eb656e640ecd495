"""Relay outbox jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runlens.functions.time import DEFAULT_AS_OF
from runlens.operators import outbox
from runlens.plans.workspace import fresh_workspace
from runlens.sources.tables import Tables

AS_OF_SQL = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"


def decode_outbox_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows for every outbox message; undecodable ones marked failed.

    Decodes once into ``<out_dir>/messages`` (raw payload kept), then writes
    the failed messages with their payload to ``<out_dir>/quarantine`` from
    that table, and returns the decoded rows.
    """
    out = out_dir or fresh_workspace(spark, "decode_outbox_messages")
    outbox.decode_payloads(Tables(spark, tables_dir).execution_outbox).write.parquet(f"{out}/messages")
    messages = spark.read.parquet(f"{out}/messages")
    outbox.quarantined(messages).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return messages.drop("payload")


def _typed(field: str, types: str) -> str:
    return f"coalesce(json_type(payload, '$.\"{field}\"') IN ({types}, 'NULL'), true)"


INTEGER_TYPES = "'UBIGINT', 'BIGINT'"

_OK_SQL = " AND ".join(
    [_typed(f, "'VARCHAR'") for f in ["execution_run_id", "dispatch_id", "event_type", "manifest_version",
                                        "created_at", "timestamp"]]
    + [f"({_typed(f, INTEGER_TYPES)} AND (json_type(payload, '$.\"{f}\"') IS DISTINCT FROM 'UBIGINT'"
       f" OR TRY_CAST(payload ->> '$.\"{f}\"' AS BIGINT) IS NOT NULL))" for f in ["unified_job_id", "seq"]]
    + [f"(json_type(payload, '$.\"{f}\"') IS DISTINCT FROM 'VARCHAR'"
       f" OR TRY_CAST(payload ->> '$.\"{f}\"' AS TIMESTAMPTZ) IS NOT NULL)" for f in ["created_at", "timestamp"]])

DECODE_OUTBOX_MESSAGES_SQL = f"""
WITH s AS (
  SELECT id, channel, payload,
         CASE WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT' THEN 'malformed'
              WHEN NOT ({_OK_SQL}) THEN 'type' END AS reason
  FROM execution_outbox)
SELECT id, channel, reason IS NULL AS ok, reason,
       CASE WHEN reason IS NULL THEN payload ->> '$.execution_run_id' END AS run_id,
       CASE WHEN reason IS NULL THEN payload ->> '$.dispatch_id' END AS dispatch_id,
       CASE WHEN reason IS NULL THEN TRY_CAST(payload ->> '$.unified_job_id' AS BIGINT) END AS unified_job_id,
       CASE WHEN reason IS NULL THEN TRY_CAST(payload ->> '$.seq' AS BIGINT) END AS seq,
       CASE WHEN reason IS NULL THEN payload ->> '$.event_type' END AS event_type,
       CASE WHEN reason IS NULL THEN payload ->> '$.manifest_version' END AS manifest_version,
       CASE WHEN reason IS NULL THEN TRY_CAST(payload ->> (CASE WHEN channel = 'request'
            THEN '$.created_at' ELSE '$.timestamp' END) AS TIMESTAMPTZ) END AS msg_ts
FROM s
"""


def decode_requests(spark: SparkSession, tables_dir: str, layout: StructType | str = outbox.REQUEST_LAYOUT,
                    out_dir: str | None = None) -> DataFrame:
    """``id, ok, reason, message`` of every relayed request, read by any nested ``layout``.

    Requests are decoded once into ``<out_dir>/requests``; those that can't be
    read are kept with their payload in ``<out_dir>/quarantine``. A rerun replaces both.
    """
    out = out_dir or fresh_workspace(spark, "decode_requests")
    requests = Tables(spark, tables_dir).execution_outbox.filter(F.col("channel") == "request")
    outbox.decode_layout(requests, layout).write.mode("overwrite").parquet(f"{out}/requests")
    decoded = spark.read.parquet(f"{out}/requests")
    outbox.quarantined(decoded).write.mode("overwrite").parquet(f"{out}/quarantine")
    return decoded.select("id", "ok", "reason", "message")


def decode_job_manifests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each relayed request told its run to do, also after templates changed."""
    manifest = F.col("message.job_manifest")
    return decode_requests(spark, tables_dir, out_dir=out_dir).select(
        "id", "ok", "reason", "message.execution_run_id", "message.unified_job_id",
        manifest.playbook.alias("playbook"), manifest.extra_vars.alias("extra_vars"), manifest["limit"].alias("host_limit"),
        manifest.forks.alias("forks"), manifest.verbosity.alias("verbosity"),
        manifest.use_fact_cache.alias("use_fact_cache"), manifest.runner_host_id.alias("runner_host_id"),
        manifest.galaxy_servers.url.alias("galaxy_urls"))


_MANIFEST_FIELDS = {"playbook": "VARCHAR", "extra_vars": "VARCHAR", "limit": "VARCHAR", "forks": "INTEGER",
                    "verbosity": "INTEGER", "use_fact_cache": "BOOLEAN", "runner_host_id": "BIGINT"}


def _fits_sql(path: str, kind: str) -> str:
    if kind in ("VARCHAR", "BOOLEAN"):
        return f"coalesce(json_type(p, '{path}') IN ('{kind}', 'NULL'), true)"
    return (f"(coalesce(json_type(p, '{path}') IN ({INTEGER_TYPES}, 'NULL'), true)"
            f" AND (coalesce(json_type(p, '{path}'), 'NULL') = 'NULL' OR TRY_CAST(p ->> '{path}' AS {kind}) IS NOT NULL))")


_SERVERS = "$.job_manifest.galaxy_servers"
_MANIFEST_OK_SQL = " AND ".join(
    [_fits_sql("$.execution_run_id", "VARCHAR"), _fits_sql("$.unified_job_id", "BIGINT"),
     "coalesce(json_type(p, '$.job_manifest') IN ('OBJECT', 'NULL'), true)"]
    + [_fits_sql(f"$.job_manifest.{f}", kind) for f, kind in _MANIFEST_FIELDS.items()]
    + [f"coalesce(json_type(p, '{_SERVERS}') IN ('ARRAY', 'NULL'), true)",
       f"len(list_filter(json_type(p, '{_SERVERS}[*]'), lambda t: t NOT IN ('OBJECT', 'NULL'))) = 0",
       f"len(list_filter(json_type(p, '{_SERVERS}[*].url'), lambda t: t NOT IN ('VARCHAR', 'NULL'))) = 0"])

DECODE_JOB_MANIFESTS_SQL = f"""
WITH s AS (SELECT id, CASE WHEN json_valid(payload) THEN payload END AS p FROM execution_outbox WHERE channel = 'request'),
r AS (SELECT id, p, CASE WHEN coalesce(json_type(p), '') <> 'OBJECT' THEN 'malformed'
                         WHEN NOT ({_MANIFEST_OK_SQL}) THEN 'type' END AS reason FROM s),
k AS (SELECT id, reason, CASE WHEN reason IS NULL THEN p END AS p FROM r)
SELECT id, reason IS NULL AS ok, reason, p ->> '$.execution_run_id' AS execution_run_id,
       CAST(p ->> '$.unified_job_id' AS BIGINT) AS unified_job_id,
       {", ".join(f"CAST(p ->> '$.job_manifest.{f}' AS {kind}) AS {'host_limit' if f == 'limit' else f}"
                  for f, kind in _MANIFEST_FIELDS.items())},
       CASE WHEN json_type(p, '{_SERVERS}') = 'ARRAY' THEN
         list_transform(CAST(json_extract(p, '{_SERVERS}') AS JSON[]), lambda x: x ->> '$.url') END AS galaxy_urls
FROM k
"""


def audit_outbox_backlog(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every undelivered message labelled waiting, in flight, abandoned or obsolete."""
    t = Tables(spark, tables_dir)
    return outbox.audit_backlog(t.execution_outbox, t.execution_runs, as_of)


AUDIT_OUTBOX_BACKLOG_SQL = f"""
SELECT o.id, o.execution_run_id, o.channel, o.attempts,
       CASE WHEN o.status = 'sending' AND o.sent_at < {AS_OF_SQL} - INTERVAL 2 MINUTE THEN 'abandoned'
            WHEN o.status = 'sending' THEN 'in_flight'
            WHEN o.channel = 'request' AND EXISTS (SELECT 1 FROM execution_runs r
                 WHERE r.id = o.execution_run_id AND r.state IN ('failed', 'canceled')) THEN 'obsolete'
            ELSE 'waiting' END AS verdict
FROM execution_outbox o WHERE o.status IN ('pending', 'sending')
"""


def outbox_delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of relay delay per channel, with cumulative bucket counts."""
    return outbox.delivery_latency(Tables(spark, tables_dir).execution_outbox)


def histogram_sql(source: str, group: str, value: str, bounds: list[str]) -> str:
    """Reference SQL of a cumulative histogram over ``source``."""
    les = ", ".join(f"({b}::DOUBLE)" for b in bounds)
    return f"""
WITH s AS ({source}), b(le) AS (VALUES {les}),
g AS (SELECT {group} AS grp, count(*) AS count, sum(v) AS sum FROM s GROUP BY 1)
SELECT g.grp AS {group}, b.le,
       (SELECT count(*) FROM s WHERE s.{group} IS NOT DISTINCT FROM g.grp AND s.v <= b.le) AS cumulative_count,
       g.count, g.sum
FROM g, b
"""


LATENCY_BOUNDS = ["0.005", "0.01", "0.025", "0.05", "0.1", "0.25", "0.5", "1", "2.5", "5", "10", "'inf'"]

OUTBOX_DELIVERY_LATENCY_SQL = histogram_sql(
    "SELECT channel, (epoch_us(sent_at) - epoch_us(created_at)) / 1e6 AS v FROM execution_outbox "
    "WHERE status = 'sent' AND sent_at IS NOT NULL", "channel", "v", LATENCY_BOUNDS)
