"""What the text operators share: word rules, the held-out fold, written intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.plans.workspace import fresh_workspace

BLANKS = r"[\x20\x09-\x0D]"
WORDS = r"[^\x20\x09-\x0D]+"
ROW = "__row"


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids that no model may learn from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def written(df: DataFrame, label: str) -> DataFrame:
    """The same rows, computed once and read back from the shared checkpoint folder.

    Later reads survive lost executors and see one fixed result, also of
    expressions that depend on partitioning such as row tags.
    """
    path = fresh_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """The same rows, written once with a number of their own in the column ROW.

    Decisions about single rows are joined back on it, since ids may be null or repeat.
    """
    return written(df.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def file_rows(scan: DataFrame) -> DataFrame:
    """The rows of files, as read, with a key of their own in the column ROW; nothing is written.

    The key is made of a row's file and its place there, so every later reading finds the same one.
    """
    place = F.lpad(F.hex("_metadata.row_index"), 16, "0")
    return scan.select("*", F.unhex(F.concat(F.md5(F.col("_metadata.file_path").cast("binary")), place)).alias(ROW))


def text_slices(texts: pd.Series, max_chars: int = 4_000_000) -> Iterator[pd.Series]:
    """Consecutive runs of a batch with at most ``max_chars`` characters, or one longer text."""
    ends = texts.str.len().cumsum().to_numpy()
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(ends.searchsorted(before + max_chars, side="right")))
        yield texts.iloc[start:stop]
        start = stop
