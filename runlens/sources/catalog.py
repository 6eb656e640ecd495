"""Publishing the history as tables of the session's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from runlens.sources.tables import CATALOG, SCHEMAS, table_path


def check_columns(name: str, found: StructType) -> None:
    """Raise an error that names the first column that is missing or has another type than declared."""
    types = {field.name: field.dataType for field in found}
    for field in StructType.fromDDL(SCHEMAS[name]):
        if field.name not in types:
            raise ValueError(f"table {name} lacks the column {field.name}")
        if _plain(types[field.name]) != _plain(field.dataType):
            raise ValueError(f"column {field.name} of table {name} is {types[field.name].simpleString()}, "
                             f"not {field.dataType.simpleString()}")


def _plain(kind: DataType) -> str:
    return kind.simpleString().lower()


def publish(spark: SparkSession, tables_dir: str, database: str, location: str) -> str:
    """Store every history table of a folder in ``database``; returns the source name for ``Tables``.

    All tables are checked before the first is written. The files lie under
    ``location``; a table that is there already is replaced.
    """
    tables: dict[str, DataFrame] = {name: spark.read.parquet(table_path(tables_dir, name)) for name in SCHEMAS}
    for name, table in tables.items():
        check_columns(name, table.schema)
    for name, table in tables.items():
        table.write.mode("overwrite").option("path", f"{location}/{name}").saveAsTable(f"{database}.{name}")
    return f"{CATALOG}{database}"
