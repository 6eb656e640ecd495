"""The history as catalog tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.plans.workspace import fresh_workspace
from runlens.sources.catalog import publish
from runlens.sources.tables import CATALOG, SCHEMAS


def publish_history_catalog(spark: SparkSession, tables_dir: str, database: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Publish all history tables in the session's catalog and count what is read back.

    Afterwards every job accepts ``catalog:<database>`` in place of the folder.
    """
    database = database or spark.catalog.currentDatabase()
    source = publish(spark, tables_dir, database, out_dir or fresh_workspace(spark, "catalog"))

    def counted(name: str) -> DataFrame:
        table = spark.table(f"{source.removeprefix(CATALOG)}.{name}")
        return table.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(table.columns[0]).alias("distinct_ids")).select(
            F.lit(name).alias("table_name"), "row_count", "distinct_ids", F.lit(len(table.columns)).alias("column_count"))

    return reduce(DataFrame.unionByName, map(counted, SCHEMAS))
