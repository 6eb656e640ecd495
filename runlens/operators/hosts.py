"""Where automation ran: coverage of inventory hosts, and hosts that saw a credential."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.operators.events import event_keys, split_valid

SUCCEEDED = ["runner_on_ok", "runner_on_changed"]
# A failed task did run on its host; an unreachable one did not.
REACHED = [*SUCCEEDED, "runner_on_failed"]
UNREACHABLE = "runner_on_unreachable"


def host_key(name: Column) -> Column:
    """A host name without outer spaces and in lower case; null where nothing is left."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def host_results(job_events: DataFrame) -> DataFrame:
    """``execution_run_id, host, event_type, ts`` of every first copy of an event that names a host."""
    events = event_keys(split_valid(job_events)[0], "event_type", "ts", "host_name")
    return (events.select("execution_run_id", host_key(F.col("host_name")).alias("host"), "event_type", "ts")
            .filter(F.col("host").isNotNull()))


def host_coverage(inventories: DataFrame, job_events: DataFrame) -> DataFrame:
    """Per host that an inventory lists: when a task last reached it and last succeeded, and since when it is out of reach.

    Results are first reduced to one row per host and run, so that a host with
    a large share of all events is combined in many tasks.
    """
    listed = (inventories.select("id", F.explode("hosts").alias("entry"))
              .select("id", host_key(F.col("entry.name")).alias("host"), "entry.enabled").filter(F.col("host").isNotNull())
              .groupBy("host").agg(F.count_distinct("id").alias("inventories"),
                                   F.bool_or(F.coalesce("enabled", F.lit(False))).alias("enabled")))
    results = host_results(job_events).filter(F.col("event_type").isin(*REACHED, UNREACHABLE))

    def latest(kinds: list[str]) -> Column:
        return F.max(F.when(F.col("event_type").isin(*kinds), F.col("ts")))

    per_host = (results.groupBy("host", "execution_run_id")
                .agg(latest(REACHED).alias("reached"), latest(SUCCEEDED).alias("succeeded"))
                .groupBy("host").agg(F.max("reached").alias("last_reached"), F.max("succeeded").alias("last_success"),
                                     F.count(F.lit(1)).alias("runs")))
    since = (results.filter(F.col("event_type") == UNREACHABLE).join(per_host.select("host", "last_reached"), "host")
             .filter(F.col("last_reached").isNull() | (F.col("ts") > F.col("last_reached")))
             .groupBy("host").agg(F.min("ts").alias("unreachable_since")))
    return listed.join(per_host, "host", "left").join(since, "host", "left").select(
        "host", "inventories", "enabled", "last_reached", "last_success", "unreachable_since",
        F.coalesce("runs", F.lit(0)).cast("long").alias("runs"))


def credential_exposure(runs: DataFrame, job_events: DataFrame) -> DataFrame:
    """Per credential and host: the runs that used the credential there, and from when to when."""
    users = runs.filter(F.col("credential_id").isNotNull()).select(F.col("id").alias("execution_run_id"), "credential_id")
    used = host_results(job_events).filter(F.col("event_type").isin(*REACHED)).join(users, "execution_run_id")
    return (used.groupBy("credential_id", "host", "execution_run_id")
            .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
            .groupBy("credential_id", "host").agg(F.count(F.lit(1)).alias("runs"), F.min("first").alias("first_used"),
                                                  F.max("last").alias("last_used")))
