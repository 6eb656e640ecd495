"""Mix sources to target weights by whole copies of documents.

Every source has a target size; each of its documents should appear target over
source size times. The whole part of that number is taken for sure. What
remains is a fractional probability, and pivotal rounding settles it: two
documents trade probability, weighted by their sizes, until one of them is in
or out, so the expected words of a source never change. Leaves of a reduction
tree settle their own documents and pass on the one that is left open; higher
levels combine those, until each source has one open document at most, of which
the mix takes the open share of its words.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.common import ROW, WORDS, numbered, written

LEAF_ROWS = 20_000
FAN_IN = 1_000
WEIGHTS = (5.0, 2.0, 1.0)
ROWS = "doc_id {id}, size long, source {source}, leaf long, whole long, share double"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source, source_size, source_rows, target`` from ``source, size``.

    Sources in order of their names, null last, take the weights in turn. They
    split ``share`` times all words by weight, but none exceeds ``most`` times
    its own size: the rest goes to the others by weight. That settles at one
    level of words per weight, found from running sums over the sources.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))) \
        .withColumn("cap", most * F.col("source_size"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    below = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(below), F.lit(0.0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(below), F.lit(0.0)))
    held = ranked.withColumn("level", level)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everyone)
    return held.select("source", "source_size", "source_rows",
                       F.least("cap", F.coalesce(open_level * F.col("weight"), F.col("cap"))).alias("target"))


def settle(rows: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Pivotal rounding within one node of the tree; at most one row keeps a share between 0 and 1."""
    order = ["size", "doc_id", *(x for x in ("text_hash", "row") if x in rows)]
    rows = rows.sort_values(order, kind="stable", na_position="last").reset_index(drop=True)
    key = f"{seed}|{len(rows)}|{rows['source'].iloc[0]}|{rows['doc_id'].iloc[0]}|{rows['doc_id'].iloc[-1]}"
    draws = np.random.default_rng(int.from_bytes(hashlib.sha256(key.encode()).digest()[:8], "little")).random(len(rows))
    size, share = rows["size"].to_numpy(float), rows["share"].to_numpy(float, copy=True)
    held = None
    for i in np.flatnonzero((share > 0) & (share < 1)):
        if held is None:
            held = i
            continue
        a, b = held, i
        up = min((1 - share[a]) * size[a], share[b] * size[b])  # words that may move from b to a
        down = min(share[a] * size[a], (1 - share[b]) * size[b])  # and from a to b
        moved = up if draws[i] * (up + down) < down else -down
        share[a] += moved / size[a]
        share[b] -= moved / size[b]
        for k in (a, b):
            if abs(share[k] - round(share[k])) < 1e-9:
                share[k] = round(share[k])
        held = next((k for k in (a, b) if 0 < share[k] < 1), None)
    return rows.assign(share=share)


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = 1.5, most: float = 2.0,
        seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        row_col: str | None = None) -> DataFrame:
    """``doc_id, size, source_size, target, copies, taken`` for every row of ``docs``.

    ``size`` counts words (null text: 0) and ``taken`` the words that the mix
    takes, repeats counted. ``copies`` is that in whole documents; only for the
    last open document of a source do the two differ by part of a text. Null
    sources form a source of their own, documents without words are never taken,
    repeated ids stay separate rows, and other columns are ignored. Reruns over
    the same rows give the same mix. ``row_col`` names a column that tells
    rows apart, which the result then has as ``row``.
    """
    own = {"text_hash": F.xxhash64(text_col), "row": F.col(row_col)} if row_col else {}
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORDS)), F.lit(0)).cast("long")
    sizes = written(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                size.alias("size"), *(x.alias(name) for name, x in own.items())), "sizes")
    targets = written(source_targets(sizes, weights, total_share, most), "targets")
    same = lambda other: sizes["source"].eqNullSafe(other["source"])
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    leaves = F.ceil(F.col("source_rows") / LEAF_ROWS)
    rows = sizes.join(F.broadcast(targets) if targets.count() < 100_000 else targets, same(targets)).select(
        "doc_id", "size", sizes["source"], F.pmod(F.xxhash64("doc_id", "size", F.lit(seed), *(["text_hash"] if row_col else [])), leaves).alias("leaf"),
        F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("share"), *own)
    schema = ROWS.format(id=sizes.schema["doc_id"].dataType.simpleString(),
                         source=sizes.schema["source"].dataType.simpleString()) + "".join(
        f", {x} {sizes.schema[x].dataType.simpleString()}" for x in own)

    is_open: Column = (F.col("share") > 0) & (F.col("share") < 1)
    node = written(rows.groupBy("source", "leaf").applyInPandas(lambda x: settle(x, seed), schema), "mix")
    done, most_leaves = node.filter(~is_open), targets.agg(F.max(F.ceil(F.col("source_rows") / LEAF_ROWS))).first()[0]
    while (most_leaves or 0) > 1:
        upper = node.filter(is_open).withColumn("leaf", F.floor(F.col("leaf") / FAN_IN))
        node = written(upper.groupBy("source", "leaf").applyInPandas(lambda x: settle(x, seed), schema), "mix")
        done, most_leaves = done.unionByName(node.filter(~is_open)), -(-most_leaves // FAN_IN)
    settled = done.unionByName(node.filter(is_open))
    return settled.join(F.broadcast(targets) if targets.count() < 100_000 else targets,
                        settled["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "source_size", "target",
        (F.col("whole") + F.round("share").cast("long")).alias("copies"),
        F.round((F.col("whole") + F.col("share")) * F.col("size")).cast("long").alias("taken"),
        *(["row"] if row_col else []))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", row_col: str | None = None, **options) -> DataFrame:
    """The documents of the mix with all their columns, each row as often as the mix takes it.

    ``row_col`` names a column that tells rows apart; without one, all rows are written once more.
    """
    rows, key, times = *((docs, row_col) if row_col else (numbered(docs), ROW)), "__times"
    taken = mix(rows, id_col=id_col, row_col=key, **options).filter("copies > 0").select(
        F.col("row").alias(key), F.col("copies").alias(times))
    return rows.join(taken, key).withColumn(
        times, F.explode(F.sequence(F.lit(1), F.col(times).cast("int")))).select(docs.columns)
