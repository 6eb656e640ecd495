"""Vectors in fixed point, packed into blocks that meet each other block by block.

A search compares a stated set of vectors with all others. Both sides are packed
into blocks of about BLOCK_VALUES components; every pair of blocks is one unit
of work for some task, so no task ever holds more than two blocks, whatever the
size of the tables or of a label.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.common import written

BLOCK_VALUES = 1 << 19
MOST_TASKS = 10_000
NO_ID = 2 ** 63 - 1  # stands for a null id while rows are compared, so null comes last


def usable(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite components; an empty vector is usable."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """Each component x as the integer floor(scale * x) + offset."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + F.lit(offset))


def integer_rows(vectors: DataFrame, scale: int, id_col: str, vector_col: str, **extra: Column) -> DataFrame:
    """``row, id, vector, dims`` and the extra columns of all usable vectors, written once.

    ``row`` is a number of its own for every row, since ids may repeat.
    """
    return written(vectors.filter(usable(F.col(vector_col))).select(
        F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(id_col), F.lit(NO_ID)).alias("id"),
        fixed_point(F.col(vector_col), scale).alias("vector"), F.size(vector_col).alias("dims"),
        *(value.alias(name) for name, value in extra.items())), "integer-vectors")


def first_of_equals(rows: DataFrame, count: int, *also: str) -> DataFrame:
    """The first ``count`` rows by id of each vector (and equal columns ``also``).

    Equal vectors tie everywhere, so no later one is among any best ``count``.
    """
    order = Window.partitionBy("vector", *also).orderBy("id", "row")
    return rows.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= count).drop("nth")


def real_id(name: str) -> Column:
    """The id as it was given, null included."""
    return F.nullif(F.col(name), F.lit(NO_ID))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.int64) for v in vectors])


def packed(rows: DataFrame, keys: list[str], pack: Callable[[pd.DataFrame], dict[str, np.ndarray]]) -> DataFrame:
    """One row per block: the keys, ``block`` and, in ``arrays``, what ``pack`` makes of the block's rows."""
    sizes = written(rows.groupBy(*keys).agg(F.ceil(
        F.count("*") * F.greatest(F.first("dims"), F.lit(1)) / BLOCK_VALUES).cast("int").alias("blocks")), "sizes")
    tasks = sizes.agg(F.least(F.sum("blocks"), F.lit(MOST_TASKS))).first()[0] or 1
    placed = rows.join(sizes, keys).withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int")).drop("blocks")

    def one(group: pd.DataFrame) -> pd.DataFrame:
        arrays = {name: [str(x.dtype), list(x.shape), x.tobytes()] for name, x in pack(group).items()}
        return group[[*keys, "block"]].head(1).assign(arrays=[arrays])

    types = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{types}, block int, arrays map<string, struct<type: string, shape: array<int>, data: binary>>"
    placed = placed.repartition(int(tasks), *keys, "block")
    return written(placed.groupBy(*keys, "block").applyInPandas(one, schema), "blocks")


def unpacked(group: pd.DataFrame) -> dict[str, np.ndarray]:
    """The arrays of a group that is a single block."""
    arrays = group["arrays"].iloc[0]
    return {name: np.frombuffer(x["data"], x["type"]).reshape(x["shape"])
            for name, x in (arrays.items() if isinstance(arrays, dict) else arrays)}


def meet(left: DataFrame, right: DataFrame, keys: list[str],
         compare: Callable[[dict[str, np.ndarray], dict[str, np.ndarray]], pd.DataFrame], schema: str) -> DataFrame:
    """What ``compare`` returns for every block of ``left`` with every block of ``right`` of equal keys."""
    count = lambda side, name: side.groupBy(*keys).agg((F.max("block") + 1).alias(name))
    blocks = written(count(left, "n_left").join(count(right, "n_right"), keys), "grid")
    tasks = blocks.agg(F.least(F.sum(F.col("n_left") * F.col("n_right")), F.lit(MOST_TASKS))).first()[0] or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    cell = [*keys, "i", "j"]
    lefts = left.join(blocks, keys).select(*keys, F.col("block").alias("i"), every("n_right").alias("j"), "arrays")
    rights = right.join(blocks, keys).select(*keys, every("n_left").alias("i"), F.col("block").alias("j"), "arrays")

    def both(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return compare(unpacked(a), unpacked(b)) if len(a) and len(b) else pd.DataFrame()

    # The number of tasks is set: the blocks are small, but comparing them is not.
    side = lambda x: x.repartition(int(tasks), *cell).groupBy(*cell)
    return side(lefts).cogroup(side(rights)).applyInPandas(both, schema)
