"""Connected components of a distributed edge list.

Union-find joins whatever the edges of one partition connect and leaves a
spanning forest. What connects different partitions is settled in rounds: every
node hooks to its neighbour of lowest random rank, and the graph shrinks to the
hooked nodes. Once the rest is no more than one partition should hold, union-find
settles it at once. The number of rounds grows with the logarithm of the graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.common import written

LAST_EDGES = 50_000


def spanning_forest(pairs) -> list[tuple[int, int]]:
    """For every node that the pairs connect to a smaller one: the node and the smallest of its tree."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = root.get(up, up)
            x = up
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        if a != b:
            root[max(a, b)] = min(a, b)
    return [(x, find(x)) for x in root]


def _local_forest(edges: DataFrame) -> DataFrame:
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = spanning_forest((a, b) for x in batches for a, b in zip(x["a"].tolist(), x["b"].tolist()))
        yield pd.DataFrame(forest, columns=["a", "b"], dtype="int64")

    return edges.select("a", "b").mapInPandas(join, "a long, b long")


def components(edges: DataFrame, last_edges: int = LAST_EDGES) -> DataFrame:
    """``node, root`` for every node of an edge, from ``a, b`` (longs, not null).

    Two nodes have equal roots if and only if edges connect them. Loops and
    repeated edges are allowed; a node with no other edge than a loop is left
    out, and without edges the result is empty. ``last_edges`` bounds what one
    task settles in the end.
    """
    hooks = []
    edges = written(_local_forest(edges), "forest")
    while edges.count() > last_edges:
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(len(hooks))).alias("rank"), F.col(node).alias("node"))
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hook = written(ends.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("to")).select(
            "node", F.least("to", rank("node"))["node"].alias("to")), "hooks")
        hooks.append(hook)
        moved = edges.join(hook.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a") \
            .join(hook.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b") \
            .filter("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct()
        edges = written(_local_forest(moved), "forest")
    trees = written(_local_forest(edges.coalesce(1)), "trees")
    roots = trees.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        trees.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
    for hook in reversed(hooks):
        later = roots.select(F.col("node").alias("to"), "root")
        roots = hook.join(later, "to", "left").select("node", F.coalesce("root", "to").alias("root"))
    return written(roots, "roots")
