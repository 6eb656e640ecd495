"""Reading a feed folder as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_feed(spark: SparkSession, feed_dir: str, schema: str | StructType) -> DataFrame:
    """A streaming scan of the Parquet files of ``feed_dir`` (one level of subfolders).

    A pass takes all files that are new as one micro-batch, so a slice that
    many tasks wrote stays together.
    """
    return spark.readStream.schema(schema).parquet(f"{feed_dir.rstrip('/')}/*")
