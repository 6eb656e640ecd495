"""Replaying recorded history as a file feed, in arrival order.

A backfill pushes past rows through the same streaming job that handles live
ones. Order matters only between micro-batches, so the rows are cut into
contiguous slices of the arrival column. Each slice is written by the tasks
that read it, without a shuffle, and one pass of the stream takes it whole before
the next slice lands; rows with equal arrival times never straddle two
slices. Slices that are in the feed already are left alone, so a replay that
was stopped goes on where it was, and a repeated one feeds nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def land(rows: DataFrame, folder: str, *partition_by: str) -> None:
    """Write ``rows`` as new files of a feed, unless the folder has them already."""
    try:
        rows.sparkSession.read.parquet(folder)
    except AnalysisException:
        rows.write.mode("append").partitionBy(*partition_by).parquet(folder)


def replay_as_feed(rows: DataFrame, arrival: str, feed_dir: str, slices: int,
                   catch_up: Callable[[], object], prefix: str = "slice") -> None:
    """Land ``rows`` in ``feed_dir`` slice by slice and call ``catch_up`` after each.

    ``catch_up`` runs the stream over what is new. Each slice is a subfolder
    ``<prefix>-<n>``; a later replay of other rows into the same feed takes a
    new prefix. The range on ``arrival`` reaches the scan of ``rows``.
    """
    micros = F.unix_micros(F.col(arrival))
    low, high = rows.agg(F.min(micros), F.max(micros)).first()
    if low is None:
        return
    edges = [low + (high + 1 - low) * i // slices for i in range(slices + 1)]
    for i, (start, end) in enumerate(zip(edges, edges[1:])):
        own = rows.filter((F.col(arrival) >= F.timestamp_micros(F.lit(start)))
                          & (F.col(arrival) < F.timestamp_micros(F.lit(end))))
        land(own, f"{feed_dir}/{prefix}-{i:06d}")
        catch_up()


def end_feed(spark: SparkSession, schema: str, arrival: str, last_micros: int, feed_dir: str,
             catch_up: Callable[[], object]) -> None:
    """Let a finite feed's timers and windows run out.

    Time in a stream moves only with its rows, so one more follows that is null
    but for its ``arrival`` at ``last_micros``. A live feed needs none.
    """
    row = spark.range(1).select(F.timestamp_micros(F.lit(last_micros)).alias(arrival))
    land(spark.createDataFrame([], schema).unionByName(row, allowMissingColumns=True), f"{feed_dir}/zz-end")
    catch_up()
