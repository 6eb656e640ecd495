"""Ordered statistics per key that stay balanced when one key is huge.

A window partitioned by run would send a run holding a third of all events to
one task. Gap statistics compose, though: a slice of a key's sorted
timestamps is summed up by its first and last time, its number of distinct
times, its longest inner gap and its count of inner gaps over a threshold,
and two adjacent slices combine from those numbers plus the one gap between
them. So each key's timestamps are cut into time buckets (an hour by
default): a window orders only one key's times within one bucket, and the
buckets of a key are stitched over one summary row per (key, bucket). A hot
key spreads over as many tasks as it has busy buckets, and everything stays
in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_profile(df: DataFrame, key: str, ts: str, threshold_seconds: float,
                bucket_seconds: int = 3600) -> DataFrame:
    """Per key over its distinct timestamps: count, first, last, longest gap, gaps over a threshold.

    Returns ``(key, distinct_ts, first_ts, last_ts, max_gap_seconds, gaps_over)``;
    ``max_gap_seconds`` is 0.0 for a key with a single distinct timestamp.
    Exact: every pair of consecutive timestamps of a key is compared once,
    inside a bucket or across the boundary of two consecutive busy buckets.
    """
    threshold_us = int(round(threshold_seconds * 1_000_000))
    # Deduplicating first lets copies collapse map-side (partial aggregation)
    # before the shuffle by (key, bucket) that the window needs.
    points = (df.select(F.col(key).cast("string").alias("k"), F.unix_micros(F.col(ts)).alias("t"))
              .filter(F.col("k").isNotNull() & F.col("t").isNotNull())
              .distinct()
              .withColumn("b", F.floor(F.col("t") / (bucket_seconds * 1_000_000))))
    in_bucket = Window.partitionBy("k", "b").orderBy("t")
    gaps = points.withColumn("gap", F.col("t") - F.lag("t").over(in_bucket))
    buckets = gaps.groupBy("k", "b").agg(
        F.count("*").alias("n"), F.min("t").alias("first_us"), F.max("t").alias("last_us"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("inner_max"),
        F.count_if(F.col("gap") > threshold_us).alias("inner_over"))
    across = Window.partitionBy("k").orderBy("b")
    stitched = (buckets
                .withColumn("boundary_gap", F.col("first_us") - F.lag("last_us").over(across))
                .groupBy("k").agg(
                    F.sum("n").alias("distinct_ts"),
                    F.min("first_us").alias("first_us"),
                    F.max("last_us").alias("last_us"),
                    F.greatest(F.max("inner_max"), F.coalesce(F.max("boundary_gap"), F.lit(0)))
                    .alias("max_gap_us"),
                    (F.sum("inner_over") + F.count_if(F.col("boundary_gap") > threshold_us))
                    .alias("gaps_over")))
    return stitched.select(
        F.col("k").alias(key), F.col("distinct_ts").cast("long"),
        F.timestamp_micros("first_us").alias("first_ts"),
        F.timestamp_micros("last_us").alias("last_ts"),
        (F.col("max_gap_us").cast("double") / 1e6).alias("max_gap_seconds"),
        F.col("gaps_over").cast("long"))
