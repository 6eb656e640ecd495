"""Shared test helpers: DuckDB views over the tables and result comparison."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A comparable, hashable form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        return round(f, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def sql_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    cur = duck(tables_dir).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def multiset(cols: list[str], rows: list[tuple], order: list[str]) -> Counter:
    idx = [cols.index(c) for c in order]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rows)


def assert_same_rows(got_cols, got_rows, exp_cols, exp_rows) -> None:
    assert sorted(got_cols) == sorted(exp_cols), (got_cols, exp_cols)
    g = multiset(got_cols, got_rows, got_cols)
    e = multiset(exp_cols, exp_rows, got_cols)
    if g != e:
        missing = list((e - g).elements())[:4]
        extra = list((g - e).elements())[:4]
        raise AssertionError(f"{sum(g.values())} rows vs {sum(e.values())} expected; "
                             f"missing {missing}; extra {extra}")


def assert_same(spark_df, sql: str, tables_dir: str) -> None:
    """The Spark result equals the SQL result as a multiset of rows (columns by name)."""
    assert_same_rows(*spark_rows(spark_df), *sql_rows(sql, tables_dir))


def folder_size(path: str) -> int:
    return sum(os.path.getsize(p) for p in glob.glob(f"{path}/**/*", recursive=True) if os.path.isfile(p))


def write_matching_jobs(spark, tables_dir: str, jobs: int) -> None:
    """Tables of one trigger rule and ``jobs`` finished jobs that match it, all made up."""
    spark.sql(f"""SELECT id, concat('job ', id) AS name, 1L AS unified_job_template_id, 1L AS organization_id,
                         'successful' AS status, timestamp_seconds(1704067200 + id) AS created_at
                  FROM range({jobs})""").write.parquet(f"{tables_dir}/unified_jobs.parquet")
    spark.sql("""SELECT 1L AS id, 'restart' AS name, true AS enabled, 'job_finished' AS event_type,
                        7L AS unified_job_template_id, timestamp_seconds(1600000000) AS created_at
              """).write.parquet(f"{tables_dir}/event_triggers.parquet")
