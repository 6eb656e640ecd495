"""The run event feed: cleaning, deduplication and per-run / per-host summaries.

The feed is at-least-once: a key (run, seq) may arrive several times, with
equal columns except ``received_at``. Every summary first reduces the feed to
one row per key with a hash aggregate on (run, seq); that key is fine-grained,
so a run holding a large share of all events still spreads over many tasks.
Per-run totals then use map-side partial aggregation.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.time import seconds_between, utc_date
from runlens.operators.sequences import gap_profile

KEY = ["execution_run_id", "seq"]
CLOSING_EVENTS = ["playbook_on_stats", "JOB_FAILED"]
FAILURE_EVENTS = ["runner_on_failed", "runner_on_unreachable"]
HOST_OUTCOMES = {
    "ok": "runner_on_ok",
    "changed": "runner_on_changed",
    "failed": "runner_on_failed",
    "skipped": "runner_on_skipped",
    "unreachable": "runner_on_unreachable",
}


def event_keys(job_events: DataFrame, *columns: str) -> DataFrame:
    """One row per (run, seq): its earliest arrival and the listed columns of that copy.

    Taking every column from one copy (the earliest) keeps a row whole even
    where copies disagree; the minimum of a struct led by the arrival time is
    a partial aggregate and needs no sort.
    """
    first = F.min(F.struct("received_at", *columns)).alias("_first")
    return (job_events.groupBy(*KEY).agg(first)
            .select(*KEY, F.col("_first.received_at").alias("received_at"),
                    *[F.col(f"_first.{c}").alias(c) for c in columns]))


def split_valid(job_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``: quarantine rows carry a ``reason``."""
    reason = (F.when(F.col("seq").isNull() | (F.col("seq") < 1), "bad_seq")
              .when(F.col("event_type").isNull() | (F.trim(F.col("event_type")) == ""),
                    "empty_event_type"))
    tagged = job_events.withColumn("reason", reason)
    return (tagged.filter(F.col("reason").isNull()).drop("reason"),
            tagged.filter(F.col("reason").isNotNull()))


def clean_events(job_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(events, quarantine)``: one row per valid key, with its copy count and UTC date.

    Every column comes from the key's earliest copy: the minimum of a struct
    led by the arrival time is a plain (partial) aggregate, needs no sort, and
    never mixes columns of different copies.
    """
    valid, quarantine = split_valid(job_events)
    columns = ["unified_job_id", "event_type", "ts", "host_name", "stdout"]
    events = (valid.groupBy(*KEY).agg(
        F.min(F.struct("received_at", *columns)).alias("_first"),
        F.count(F.lit(1)).alias("copies"))
        .select(*KEY, *[F.col(f"_first.{c}").alias(c) for c in columns],
                F.col("_first.received_at").alias("received_at"), "copies")
        .withColumn("event_date", utc_date(F.col("ts"))))
    return events, quarantine


def sequence_gaps(job_events: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: sequence range, holes, repeats, and whether the feed is ahead of the run."""
    per_key = job_events.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"))
    per_run = per_key.groupBy("execution_run_id").agg(
        F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"),
        F.count(F.lit(1)).alias("distinct_seq"), F.sum("rows").alias("rows"))
    recorded = runs.select(F.col("id").alias("execution_run_id"), "last_event_seq")
    return (per_run.join(recorded, "execution_run_id", "left")
            .select("execution_run_id", "min_seq", "max_seq", "distinct_seq",
                    (F.col("max_seq") - F.col("min_seq") + 1 - F.col("distinct_seq")).alias("missing"),
                    (F.col("rows") - F.col("distinct_seq")).alias("repeated"),
                    "last_event_seq",
                    F.coalesce(F.col("max_seq") > F.col("last_event_seq"), F.lit(False)).alias("behind")))


def late_events(job_events: DataFrame, delay: timedelta = timedelta(minutes=10)) -> DataFrame:
    """First deliveries that arrived more than ``delay`` after the event happened."""
    first = event_keys(job_events, "event_type", "ts")
    lateness = seconds_between(F.col("received_at"), F.col("ts"))
    return (first.withColumn("lateness_seconds", lateness)
            .filter(F.col("lateness_seconds") > F.lit(delay.total_seconds()))
            .select(*KEY, "event_type", "ts", "received_at", "lateness_seconds"))


def host_outcomes(job_events: DataFrame) -> DataFrame:
    """Per target host (trimmed, lower-cased): task results by kind and distinct runs."""
    keys = event_keys(job_events, "host_name", "event_type").filter(F.col("host_name").isNotNull())
    hosted = keys.select(F.lower(F.trim("host_name")).alias("host"), "execution_run_id", "event_type")
    per_run = hosted.groupBy("host", "execution_run_id").agg(
        *[F.count_if(F.col("event_type") == t).alias(name) for name, t in HOST_OUTCOMES.items()])
    return per_run.groupBy("host").agg(
        *[F.sum(name).cast("long").alias(name) for name in HOST_OUTCOMES],
        F.count(F.lit(1)).alias("runs"))


def run_event_summary(job_events: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run of the run table: event counts, time span and whether it closed normally."""
    keys = event_keys(job_events, "event_type", "ts")
    per_run = keys.groupBy("execution_run_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type").isin(*FAILURE_EVENTS)).alias("failures"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.bool_or(F.col("event_type").isin(*CLOSING_EVENTS)).alias("closed"))
    base = runs.select(F.col("id").alias("execution_run_id"), "state")
    return (base.join(per_run, "execution_run_id", "left")
            .select(F.col("execution_run_id").alias("run_id"), "state",
                    F.coalesce("events", F.lit(0)).cast("long").alias("events"),
                    F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
                    "first_ts", "last_ts",
                    F.coalesce("closed", F.lit(False)).alias("closed")))


def distinct_events_per_run(job_events: DataFrame) -> DataFrame:
    """``(execution_run_id, unified_job_id, events)``: distinct keys per run."""
    per_key = job_events.groupBy(*KEY).agg(F.any_value("unified_job_id").alias("unified_job_id"))
    return per_key.groupBy("execution_run_id").agg(
        F.any_value("unified_job_id").alias("unified_job_id"), F.count(F.lit(1)).alias("events"))


def busiest_runs(job_events: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` runs by distinct events, with their share of all distinct events.

    The top-k is a per-partition take-ordered followed by a merge; the total
    is a scalar subquery, so no task sees more than ``top`` rows per partition.
    """
    per_run = distinct_events_per_run(job_events)
    total = per_run.agg(F.sum("events")).scalar()
    best = per_run.orderBy(F.col("events").desc(), F.col("execution_run_id").asc()).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("events").desc(), F.col("execution_run_id").asc())))
    return ranked.select(F.col("rank").cast("int"), "execution_run_id", "unified_job_id",
                         F.col("events").cast("long"),
                         (F.col("events").cast("double") / total.cast("double")).alias("share"))


def heartbeat_gaps(job_events: DataFrame, grace_seconds: float = 120.0) -> DataFrame:
    """Per run: distinct events, first and last event time, longest silence, gaps over the grace."""
    counts = (job_events.groupBy(*KEY).agg(F.lit(1).alias("one"))
              .groupBy("execution_run_id").agg(F.count(F.lit(1)).alias("events")))
    profile = gap_profile(job_events, "execution_run_id", "ts", grace_seconds)
    return (counts.join(profile, "execution_run_id")
            .select("execution_run_id", F.col("events").cast("long"), "first_ts", "last_ts",
                    "max_gap_seconds", F.col("gaps_over").alias("gaps_over_grace")))
