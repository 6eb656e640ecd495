"""Summaries of runs that are kept up to date from newly arrived events alone.

A log grows with every batch: for each run and 64 sequence numbers, which of
them were new and what the new events say. It is a small part of the feed, tells
a later copy of an event without the event, and adds up to one row per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.operators.events import CLOSING_EVENTS, KEY, split_valid

RUN = KEY[0]
LOG_SCHEMA = ("execution_run_id STRING, block BIGINT, mask BIGINT, last_seq BIGINT, first_ts TIMESTAMP, "
              "last_ts TIMESTAMP, closed BOOLEAN, batch DATE")
SHARES = 1 << 20


def news(events: DataFrame, log: DataFrame) -> DataFrame:
    """What a batch of ``events`` adds to the ``log`` of earlier batches."""
    valid, _ = split_valid(events)
    # Everything below groups and joins within a run's block, so the events are shuffled once.
    blocks = valid.withColumn("block", F.floor(F.col("seq") / 64)).repartition(RUN, "block")
    keyed = (blocks.groupBy(RUN, "block", "seq").agg(F.min(F.struct("received_at", "event_type", "ts")).alias("first"))
             .select(RUN, "block", "seq", "first.event_type", "first.ts",
                     F.expr("shiftleft(1L, cast(seq % 64 AS int))").alias("bit")).alias("e"))
    known = log.select(RUN, "block", "mask").alias("k")
    return (keyed.join(known, (F.col(f"e.{RUN}") == F.col(f"k.{RUN}")) & (F.col("e.block") == F.col("k.block"))
                       & (F.col("e.bit").bitwiseAND(F.col("k.mask")) != 0), "left_anti")
            .groupBy(RUN, "block").agg(
                F.bit_or("bit").alias("mask"), F.max("seq").alias("last_seq"), F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"), F.bool_or(F.col("event_type").isin(*CLOSING_EVENTS)).alias("closed")))


def log_of_runs(log: DataFrame, events: DataFrame) -> DataFrame:
    """The rows of ``log`` on runs that ``events`` may hold, and few others.

    Runs are told apart by one of SHARES hashes, so what every task needs to know of
    the events stays small, and a batch shuffles its own runs' log instead of all.
    """
    share = F.pmod(F.xxhash64(RUN), F.lit(SHARES))
    return (log.withColumn("share", share)
            .join(F.broadcast(events.select(share.alias("share")).distinct()), "share", "left_semi").drop("share"))


def run_summaries(log: DataFrame) -> DataFrame:
    """One row per run from the whole log."""
    per_batch = log.groupBy(RUN, "batch").agg(
        F.sum(F.bit_count("mask")).alias("events"), F.max("last_seq").alias("last_seq"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.bool_or("closed").alias("closed"))
    return per_batch.groupBy(RUN).agg(
        F.sum("events").alias("events"), F.max("last_seq").alias("last_seq"), F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"), F.bool_or("closed").alias("closed"), F.count("*").alias("updates"),
        F.max("batch").alias("updated_on"))
