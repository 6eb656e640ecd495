"""Relay outbox: decoding payloads, labelling the backlog, delivery latency."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runlens.functions import json as J
from runlens.functions.time import DEFAULT_AS_OF, iso_timestamp, seconds_between, ts_lit
from runlens.operators.metrics import DEFAULT_BOUNDS, cumulative_histogram

ABANDON_AFTER = timedelta(minutes=2)

# Payload fields and the JSON type each must have when present.
STRING_FIELDS = ["execution_run_id", "dispatch_id", "event_type", "manifest_version"]
INTEGER_FIELDS = ["unified_job_id", "seq"]
TIME_FIELDS = ["created_at", "timestamp"]


def decode_messages(outbox: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(decoded, quarantine)``: typed rows per message; failed ones also kept raw."""
    decoded = decode_payloads(outbox)
    return decoded.drop("payload"), quarantined(decoded)


def decode_payloads(outbox: DataFrame) -> DataFrame:
    """Typed rows per message, with the raw ``payload`` kept beside them.

    A payload is ok when it is a JSON object whose present fields have the
    right JSON type (strings, 64-bit integers, ISO-8601 time strings); missing
    or null fields are allowed, so ``{}`` is ok. Otherwise ``reason`` is
    ``malformed`` (not an object) or ``type`` and every decoded column is NULL.
    """
    fields = STRING_FIELDS + INTEGER_FIELDS + TIME_FIELDS
    parsed = outbox.select("id", "channel", "payload", J.parse(F.col("payload")).alias("_v"))
    # One schema string per field, computed once, keeps the generated code small.
    schemas = parsed.select(
        "*", J.is_object(F.col("_v")).alias("_object"),
        *[F.schema_of_variant(J.field(F.col("_v"), f)).alias(f"_s_{f}") for f in fields],
        *[iso_timestamp(J.field_as(F.col("_v"), f, "string")).alias(f"_t_{f}") for f in TIME_FIELDS])

    def allowed(f: str, *kinds: str) -> Column:
        k = J.kind_of_schema(F.col(f"_s_{f}"))
        return k.isNull() | k.isin("null", *kinds)

    typed = F.lit(True)
    for f in STRING_FIELDS:
        typed = typed & allowed(f, "string")
    for f in INTEGER_FIELDS:
        typed = typed & allowed(f, "integer")
    for f in TIME_FIELDS:
        is_text = J.kind_of_schema(F.col(f"_s_{f}")) == "string"
        typed = typed & allowed(f, "string") & ~(is_text & F.col(f"_t_{f}").isNull())
    reason = (F.when(~F.col("_object"), "malformed").when(~typed, "type")
              .otherwise(F.lit(None).cast("string")))
    staged = schemas.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    pv = F.col("_v")

    def when_ok(c):
        return F.when(ok, c)

    decoded = staged.select(
        "id", "channel", ok.alias("ok"), "reason", "payload",
        when_ok(J.field_as(pv, "execution_run_id", "string")).alias("run_id"),
        when_ok(J.field_as(pv, "dispatch_id", "string")).alias("dispatch_id"),
        when_ok(J.field_as(pv, "unified_job_id", "bigint")).alias("unified_job_id"),
        when_ok(J.field_as(pv, "seq", "bigint")).alias("seq"),
        when_ok(J.field_as(pv, "event_type", "string")).alias("event_type"),
        when_ok(J.field_as(pv, "manifest_version", "string")).alias("manifest_version"),
        when_ok(F.when(F.col("channel") == "request", F.col("_t_created_at"))
                .otherwise(F.col("_t_timestamp"))).alias("msg_ts"))
    return decoded


# What a relayed request tells an executor to do.
REQUEST_LAYOUT = (
    "execution_run_id STRING, unified_job_id BIGINT, job_manifest STRUCT<playbook: STRING, extra_vars: STRING, "
    "limit: STRING, forks: INT, verbosity: INT, use_fact_cache: BOOLEAN, runner_host_id: BIGINT, "
    "galaxy_servers: ARRAY<STRUCT<url: STRING>>>")


def decode_layout(outbox: DataFrame, layout: StructType | str = REQUEST_LAYOUT) -> DataFrame:
    """``id, channel, ok, reason, payload, message``: payloads read by any nested layout.

    ``layout`` is a struct type or its DDL text, and ``message`` a column of that
    type. A payload is ok when it is a JSON object in which every field of the
    layout that is present and not null has its type, at any depth. Otherwise
    ``message`` is NULL and ``reason`` is ``malformed`` (no object) or ``type``.
    """
    kind = StructType.fromDDL(layout) if isinstance(layout, str) else layout
    value = F.col("_v")
    parsed = outbox.select("id", "channel", "payload", J.parse(F.col("payload")).alias("_v"))
    judged = parsed.withColumn("reason", F.when(~J.is_object(value), "malformed").when(~J.fits(value, kind), "type"))
    ok = F.col("reason").isNull()
    return judged.select("id", "channel", ok.alias("ok"), "reason", "payload",
                         F.when(ok, J.typed_value(value, kind)).alias("message"))


def quarantined(decoded: DataFrame) -> DataFrame:
    """The failed messages of a decoded table that kept ``payload``, with their reason.

    Filter a written decoded table, not the decoding plan itself: a filter on
    ``ok`` would be pushed into the decoding and inline its JSON inspection
    once per reference.
    """
    return decoded.filter(~F.col("ok")).select("id", "channel", "reason", "payload")


def audit_backlog(outbox: DataFrame, runs: DataFrame | None,
                  as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Undelivered messages labelled waiting, in_flight, abandoned or obsolete.

    ``obsolete`` needs the run table: a pending request whose run failed or was
    canceled will never be wanted. Pass ``runs=None`` to skip that check.
    """
    pending = outbox.filter(F.col("status").isin("pending", "sending")).select(
        "id", "execution_run_id", "channel", "attempts", "status", "sent_at")
    if runs is not None:
        dead = runs.filter(F.col("state").isin("failed", "canceled")).select(
            F.col("id").alias("execution_run_id"), F.lit(True).alias("_dead"))
        pending = pending.join(dead, "execution_run_id", "left")
    else:
        pending = pending.withColumn("_dead", F.lit(None).cast("boolean"))
    verdict = (F.when((F.col("status") == "sending") & (F.col("sent_at") < ts_lit(as_of - ABANDON_AFTER)),
                      "abandoned")
               .when(F.col("status") == "sending", "in_flight")
               .when((F.col("channel") == "request") & F.coalesce("_dead", F.lit(False)), "obsolete")
               .otherwise("waiting"))
    return pending.select("id", "execution_run_id", "channel", "attempts", verdict.alias("verdict"))


def delivery_latency(outbox: DataFrame, bounds=DEFAULT_BOUNDS) -> DataFrame:
    """Cumulative histogram of creation-to-send delay per channel."""
    sent = outbox.filter((F.col("status") == "sent") & F.col("sent_at").isNotNull())
    return cumulative_histogram(sent, seconds_between(F.col("sent_at"), F.col("created_at")),
                                ["channel"], bounds)
