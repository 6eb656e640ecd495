"""How full runner hosts are and were."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.time import DEFAULT_AS_OF, ts_lit

ACTIVE_STATES = ("running", "reconciling")
HOST = "runner_host_id"


def host_saturation(runs: DataFrame, hosts: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Peak, busy time, time at capacity and present use of every runner host.

    Starts and ends become steps of +1 and -1. Each (host, day) is summed up on
    its own and continues from the sum of the days before it, so a host that
    holds a large share of all runs is spread over its days.
    """
    active = F.col("state").isin(*ACTIVE_STATES)
    end = F.coalesce("finished_at", F.when(active, ts_lit(as_of)))
    placed = runs.filter(F.col(HOST).isNotNull())
    spans = placed.select(HOST, F.unix_micros("started_at").alias("from_us"), F.unix_micros(end).alias("to_us")) \
        .filter("to_us > from_us")
    steps = (spans.select(HOST, F.explode(F.array(
        F.struct(F.col("from_us").alias("us"), F.lit(1).alias("step")),
        F.struct(F.col("to_us").alias("us"), F.lit(-1).alias("step")))).alias("s"))
        .groupBy(HOST, F.col("s.us").alias("us")).agg(F.sum("s.step").alias("step"))
        .withColumn("day", F.floor(F.col("us") / 86_400_000_000)))
    by_day = Window.partitionBy(HOST).orderBy("day")
    days = steps.groupBy(HOST, "day").agg(F.sum("step").alias("net"), F.min("us").alias("first")).select(
        HOST, "day", F.coalesce(F.sum("net").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"),
        F.lead("first").over(by_day).alias("next_day"))
    capacities = hosts.select(F.col("id").alias(HOST), "enabled", F.when(F.col("capacity") >= 1, F.col("capacity")).alias("capacity"))
    in_day = Window.partitionBy(HOST, "day").orderBy("us")
    levels = steps.join(days, [HOST, "day"]).select(
        HOST, "us", (F.col("base") + F.sum("step").over(in_day)).alias("level"),
        F.coalesce(F.lead("us").over(in_day), "next_day").alias("until"))
    full = F.when(F.col("level") >= F.col("capacity"), F.col("until") - F.col("us")).otherwise(F.lit(0))
    history = levels.join(capacities.select(HOST, "capacity"), HOST, "left").groupBy(HOST).agg(
        F.max(F.struct("level", (-F.col("us")).alias("minus_us"))).alias("top"), F.sum(full).alias("full_us"),
        F.sum(F.col("level") * (F.coalesce("until", "us") - F.col("us"))).alias("busy_us"))
    now = placed.filter(active).groupBy(HOST).agg(F.count(F.lit(1)).alias("now"))
    seconds = lambda us: F.coalesce(us, F.lit(0)).cast("double") / 1e6
    known = F.col("capacity").isNotNull()
    return capacities.join(history, HOST, "full").join(now, HOST, "left").select(
        HOST, "enabled", "capacity", F.coalesce("top.level", F.lit(0)).cast("bigint").alias("peak"),
        F.timestamp_micros(-F.col("top.minus_us")).alias("peak_at"), seconds(F.col("busy_us")).alias("busy_seconds"),
        F.when(known, seconds(F.col("full_us"))).alias("saturated_seconds"),
        F.when(known, F.coalesce("now", F.lit(0)).cast("double") / F.col("capacity")).alias("utilization"))
