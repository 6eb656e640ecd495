"""Append-only keyed ledgers: only keys not already present land.

A ledger is a Parquet folder partitioned by ``batch``. Each append writes one
new batch folder through Spark's commit protocol and returns the rows read
back from that folder, so the caller sees exactly what was materialized, and
a re-evaluation can never observe its own rows. One writer per ledger path.

A ledger that grows with history (every event key ever seen) should not be
read whole for every append. When each key's rows agree on some coarse
column, such as the event date of an event, the ledger can be partitioned by
it (``partition_by``): an append then reads only the range of partitions its
own rows span, and Parquet partition pruning skips the rest. Where a batch
has far more rows than, say, jobs that they belong to, ``group`` names that
column: keys are then compared only if the ledger knows some of these jobs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COLUMN = "batch"
# A filter of keys has at most so many rows of 64 bits, however many keys it marks.
FILTER_WORDS = 1 << 19


def read_ledger(spark: SparkSession, path: str, keep_batch: bool = False) -> DataFrame | None:
    """The ledger's rows without the batch column, or None if it does not exist yet."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return df if keep_batch else df.drop(BATCH_COLUMN)


def first_per_key(rows: DataFrame, keys: Sequence[str],
                  order_by: Sequence[Column] | None = None) -> DataFrame:
    """One row per key: the first by ``order_by`` (any row when no order is given).

    The window only sorts rows of one key; keys of a ledger are fine-grained
    (a run and a sequence number, a trigger and a job), so no key is hot.
    """
    if not order_by:
        return rows.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order_by)
    # Few keys repeat, so a search for each key's first row before the shuffle, as a rank gets, would only sort twice.
    return rows.withColumn("_first", F.lag(F.lit(1)).over(w).isNull()).filter("_first").drop("_first")


def repeated_keys(rows: DataFrame, existing: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """A filter that marks each key of ``rows`` that repeats there or is in ``existing``, and few others.

    Keys are told apart by hashes, so nothing but numbers is shuffled.
    """
    number = F.xxhash64(*keys).alias("number")
    repeated = rows.groupBy(number).count().filter("count > 1").select("number")
    if existing is not None:
        # A small batch is sent to the ledger's tasks, so that the ledger is not shuffled.
        repeated = repeated.unionAll(existing.select(number).join(rows.select(number), "number", "left_semi"))
    return (repeated.groupBy(F.pmod("number", F.lit(FILTER_WORDS)).alias("_word"))
            .agg(F.bit_or(_bit(F.col("number"))).alias("_bits")))


def _bit(number: Column) -> Column:
    # The topmost six bits choose one of 64; the lowest choose the word.
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(number, 58).cast("int"))


def key_filter(rows: DataFrame, marked: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """``rows`` with a column ``name``: whether the filter ``marked`` has the row's key."""
    number = F.xxhash64(*keys)
    return (rows.withColumn("_word", F.pmod(number, F.lit(FILTER_WORDS))).join(F.broadcast(marked), "_word", "left")
            .withColumn(name, F.coalesce(F.col("_bits").bitwiseAND(_bit(number)) != 0, F.lit(False)))
            .drop("_word", "_bits"))


def new_rows(rows: DataFrame, existing: DataFrame | None, keys: Sequence[str],
             order_by: Sequence[Column] | None = None, partition_by: str | None = None,
             group: str | None = None, distinct: bool = False) -> DataFrame:
    """Rows of ``rows`` whose key is not in ``existing``, one per key.

    With ``partition_by``, only the ledger partitions between the smallest and
    the largest value in ``rows`` are read (a key's rows must agree on it).
    With ``group``, one of the keys, nothing is compared if ``existing`` has none
    of its values. ``distinct`` says that no key repeats within ``rows``.
    """
    fresh = rows if distinct else first_per_key(rows, keys, order_by)
    if existing is None:
        return fresh
    if group is not None:
        known = existing.select(group).distinct().join(rows.select(group).distinct(), group)
        if known.isEmpty():
            return fresh
    if partition_by is not None:
        span = rows.agg(F.min(partition_by).alias("low"), F.max(partition_by).alias("high"),
                         F.count_if(F.col(partition_by).isNull()).alias("nulls")).first()
        touched = F.col(partition_by).between(span["low"], span["high"])
        existing = existing.filter(touched | F.col(partition_by).isNull() if span["nulls"] else touched)
    return fresh.join(existing.select(*keys), list(keys), "left_anti")


def append_new(rows: DataFrame, path: str, keys: Sequence[str],
               order_by: Sequence[Column] | None = None,
               batch_id: str | None = None, partition_by: str | None = None,
               group: str | None = None, distinct: bool = False) -> DataFrame:
    """Append the unseen keys of ``rows`` to the ledger at ``path``; existing rows win.

    Returns the appended rows (possibly none). ``batch_id`` names the batch
    folder; a streaming caller passes its epoch so a replayed epoch appends
    nothing new. ``partition_by`` names a column of ``rows`` that all rows of
    a key share; the ledger is partitioned by it so appends read only the
    partitions they touch. A ledger keeps the partitioning it was created with.
    ``group`` and ``distinct`` are those of ``new_rows``.
    """
    spark = rows.sparkSession
    existing = read_ledger(spark, path)
    fresh = new_rows(rows, existing, keys, order_by, partition_by, group, distinct)
    # Batch ids start with a letter, so partition discovery always reads them as text.
    batch = batch_id or f"run-{uuid.uuid4().hex}"
    layout = [partition_by, BATCH_COLUMN] if partition_by else [BATCH_COLUMN]
    (fresh.withColumn(BATCH_COLUMN, F.lit(batch))
     .write.mode("append").partitionBy(*layout).parquet(path, compression="zstd"))
    written = read_ledger(spark, path, keep_batch=True)
    if written is None:
        return spark.createDataFrame([], rows.schema)
    return written.filter(F.col(BATCH_COLUMN) == batch).select(*rows.columns)
