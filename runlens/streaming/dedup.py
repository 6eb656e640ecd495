"""Exactly one copy of each event from an at-least-once feed.

The relay delivers run events at least once: a copy may come seconds or
hours after the first. Events that arrived within the delay before the newest
one are held back in a small folder, as an earlier copy may still come; the
next micro-batch takes them up. All others land in a keyed ledger: of the
copies in a batch the earliest arrival, and none whose key is there already.

Few events have copies. A small filter, made from the keys alone, tells which
events may have one; only these are shuffled and compared, and the
others go to the ledger as they are. Copies are known by their key and by nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from runlens.sources.ledger import BATCH_COLUMN, key_filter, new_rows, read_ledger, repeated_keys

EVENT_KEYS = ("execution_run_id", "seq")
DELAY = timedelta(minutes=10)


def dedup_feed(feed: DataFrame, ledger_path: str, keys: Sequence[str] = EVENT_KEYS,
               arrival: str = "received_at", delay: timedelta = DELAY) -> DataStreamWriter:
    """A stream writer that lands each key of ``feed``, a stream of Parquet files, once in the ledger at ``ledger_path``.

    ``arrival`` must not fall from one micro-batch to the next by more than the
    delay. What a batch sets aside is in ``<ledger_path>-open``, a folder per
    batch: events held back, and events that may have copies. The filter that
    tells them is in ``<ledger_path>-repeated``.
    """
    def land(arrivals: DataFrame, epoch_id: int) -> None:
        spark = arrivals.sparkSession
        files = arrivals.groupBy("file_path").agg(F.max("micros").alias("newest")).collect()
        newest = max((f.newest or 0 for f in files), default=0)
        batch = (spark.read.schema(feed.schema).parquet(*[unquote(f.file_path) for f in files]) if files
                 else spark.createDataFrame([], feed.schema))
        settled = F.col(arrival) < F.timestamp_micros(F.lit(newest - int(delay.total_seconds() * 1_000_000)))
        earlier = read_ledger(spark, f"{ledger_path}-open/epoch-{epoch_id - 1}")
        # Rows that only end a feed have no key.
        rows = (batch if earlier is None else batch.unionByName(earlier.filter("held").drop("held"))).filter(
            F.col(keys[0]).isNotNull())
        known = read_ledger(spark, ledger_path)
        aside, marks = f"{ledger_path}-open/epoch-{epoch_id}", f"{ledger_path}-repeated/epoch-{epoch_id}"
        found = repeated_keys(rows.filter(settled), known, keys)
        found.write.mode("overwrite").parquet(marks)
        repeated = spark.read.schema(found.schema).parquet(marks)
        rows = key_filter(rows, repeated, keys, "repeated").withColumn("held", ~settled)
        rows.filter("held OR repeated").drop("repeated").write.mode("overwrite").parquet(aside)
        doubtful = spark.read.schema(StructType(feed.schema.fields).add("held", "boolean")).parquet(aside).filter("NOT held")
        if known is not None:
            known = key_filter(known.select(*keys), repeated, keys, "repeated").filter("repeated")
        first = new_rows(doubtful, known, keys, [F.col(arrival).asc()])
        (rows.filter("NOT held AND NOT repeated").drop("repeated").unionByName(first).drop("held")
         .write.mode("append").parquet(f"{ledger_path}/{BATCH_COLUMN}=epoch-{epoch_id}", compression="zstd"))

    # A micro-batch is whole rows to whoever scans it. Several scans follow, most of them of few columns,
    # so the stream tells which files are new and they are read as a table.
    return feed.select("_metadata.file_path", F.unix_micros(arrival).alias("micros")).writeStream.foreachBatch(land)
