"""Exact top-k search by inner product over a vector-approximation file.

Every block of vectors keeps a grid of its own: CELLS intervals per dimension,
each with about as many vectors, and one byte per component that names the
interval. A query scans these bytes first. The ends of the intervals bound its
inner product with every vector from below and above, and vectors whose upper
bound is under the kth lower bound can't be among the best k. Exact vectors are
then read in the order of their bounds: the k most promising give a score that
the result can't fall below, and after that only those whose bound still
reaches it. What is left unread can't change the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.common import written
from runlens.llm.vector_blocks import first_of_equals, integer_rows, matrix, meet, packed, real_id

CELLS = 256
SLICE = 128  # queries that are compared with a block at once
ROUNDING = 2.0 ** -40


def approximate(vectors: np.ndarray, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cell of every component, and the least and greatest value in each dimension's cells."""
    ordered = np.sort(vectors, axis=0)
    starts = ordered[np.arange(cells) * len(ordered) // cells]
    codes = np.empty(vectors.shape, np.uint8)
    low, high = np.zeros((2, *starts.shape), np.int64)
    for d in range(vectors.shape[1]):
        codes[:, d] = np.searchsorted(starts[:, d], vectors[:, d], side="right") - 1
        last = np.searchsorted(ordered[:, d], starts[1:, d], side="left") - 1
        low[:, d], high[:, d] = starts[:, d], [*ordered[last.clip(min=0), d], ordered[-1, d]]
    return codes, low, high


def bounds(queries: np.ndarray, codes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible inner product of each query with each approximated vector."""
    each = np.arange(codes.shape[1])
    low, high = low[codes, each].astype(float), high[codes, each].astype(float)
    up, down = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
    largest = max(np.abs(low).max(initial=0), np.abs(high).max(initial=0))
    slack = ROUNDING * largest * np.abs(queries).sum(axis=1, keepdims=True)
    return up @ low.T + down @ high.T - slack, up @ high.T + down @ low.T + slack


def _scan(k: int):
    def scan(queries: dict[str, np.ndarray], cells: dict[str, np.ndarray]) -> pd.DataFrame:
        """Vectors of a block that may be among a query's best k."""
        found = []
        for i in range(0, len(queries["row"]), SLICE):
            own = queries["row"][i:i + SLICE]
            lower, upper = bounds(queries["vector"][i:i + SLICE], cells["codes"], cells["low"], cells["high"])
            itself = own[:, None] == cells["row"]
            lower[itself] = upper[itself] = -np.inf
            floor = np.partition(lower, -k, axis=1)[:, -k] if lower.shape[1] > k else np.full(len(own), -np.inf)
            q, v = np.nonzero((upper >= floor[:, None]) & ~itself)
            found.append(pd.DataFrame({"query": own[q], "row": cells["row"][v], "lower": lower[q, v], "upper": upper[q, v]}))
        return pd.concat(found)
    return scan


def _pack_cells(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    codes, low, high = approximate(matrix(rows["vector"]))
    return {"row": rows["row"].to_numpy(), "codes": codes, "low": low, "high": high}


def _pack_queries(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    return {"row": rows["row"].to_numpy(), "vector": matrix(rows["vector"])}


def best_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other rows for every row that ``is_query`` holds for.

    Components count as floor(scale * x) and scores are exact integers; a score
    beyond a long is an error. Ties go to the smaller id, null last. Vectors that
    are null or hold null or non-finite components take no part, and vectors of
    different lengths don't meet. A query with fewer than ``k`` partners gets
    them all, one without any has no row. Repeated rows are rows of their own:
    each is searched for and may be found. Other columns are ignored.
    """
    rows = integer_rows(vectors, scale, id_col, vector_col, is_query=F.coalesce(is_query, F.lit(False)))
    queries = rows.filter("is_query")
    # One more than k, since a query may be one of the equal vectors itself.
    cells = packed(first_of_equals(rows, k + 1).select("row", "dims", "vector"), ["dims"], _pack_cells)
    near = written(meet(packed(queries.select("row", "dims", "vector"), ["dims"], _pack_queries), cells, ["dims"],
                        _scan(k), "query long, row long, lower double, upper double"), "candidates")

    by_lower = Window.partitionBy("query").orderBy(F.desc("lower"))
    floor = near.withColumn("n", F.row_number().over(by_lower)).filter(F.col("n") == k).select(
        "query", F.col("lower").alias("floor"))
    by_upper = Window.partitionBy("query").orderBy(F.desc("upper"), "row")
    near = written(near.join(floor, "query", "left").filter(F.col("floor").isNull() | (F.col("upper") >= F.col("floor")))
                   .select("query", "row", "upper", F.row_number().over(by_upper).alias("turn")), "in-order")

    first = written(_read(near.filter(F.col("turn") <= k), rows, queries), "first-read")
    sure = first.groupBy("query").agg(F.min("score").alias("sure"))
    rest = _read(near.filter(F.col("turn") > k).join(sure, "query").filter(F.col("upper") >= F.col("sure")), rows, queries)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    return first.unionByName(rest).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        real_id("query_id").alias("query_id"), "rank", real_id("id").alias("vec_id"), "score")


def _read(pairs: DataFrame, rows: DataFrame, queries: DataFrame) -> DataFrame:
    """Exact scores of pairs ``query, row``."""
    product = F.aggregate(F.zip_with("vector", "asked", lambda x, y: x * y), F.lit(0).cast("long"), lambda x, y: x + y)
    asked = queries.select(F.col("row").alias("query"), F.col("id").alias("query_id"), F.col("vector").alias("asked"))
    return pairs.select("query", "row").join(rows.select("row", "id", "vector"), "row").join(asked, "query").select(
        "query", "query_id", "row", "id", product.alias("score"))
