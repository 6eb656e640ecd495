"""Near-duplicate vectors by an inverted multi-index.

The two halves of a unit vector are quantised by codebooks of their own, and
the product of both codebooks is a fine grid of cells that costs little to
train. A query visits cells in order of their distance, by the multi-sequence
traversal of both sorted codebooks, until the share of neighbours that the index
was asked for is reached. Every pair that meets in a cell is verified by its
cosine in double precision.

Codebooks grow with the square root of the largest label, so that a cell holds
about CELL_ROWS of its vectors however many there are. They stop at MAX_CODEWORDS,
which bounds the sample that they are fitted on.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.common import written
from runlens.llm.components import components, spanning_forest

MIN_CODEWORDS, MAX_CODEWORDS = 16, 1_000
CELL_ROWS = 20
SAMPLE_ROWS = 5_000  # at least; large codebooks take CODEWORD_ROWS for each codeword
CODEWORD_ROWS = 20
RECALL = 0.995  # of pairs exactly at the least cosine; closer ones are found more often
BLOCK_ROWS = 2_000


def unit_rows(vectors) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    x = np.stack([np.asarray(v, float) for v in vectors])
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def codewords(rows: int) -> int:
    """Size of each codebook for a label of so many vectors."""
    return min(max(MIN_CODEWORDS, int(np.ceil((rows / CELL_ROWS) ** 0.5))), MAX_CODEWORDS)


class MultiIndex:
    """Two codebooks of ``size`` codewords and the number of cells that a query visits."""

    def __init__(self, sample: np.ndarray, cosine: float, size: int = MIN_CODEWORDS, recall: float = RECALL, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.cut = sample.shape[1] // 2
        self.books = [self._codebook(half, size, rng) for half in (sample[:, :self.cut], sample[:, self.cut:])]
        # Neighbours at the least cosine, made from the sample, show how far a query must go.
        sample = sample[:SAMPLE_ROWS]
        noise = rng.standard_normal(sample.shape)
        noise -= (noise * sample).sum(axis=1, keepdims=True) * sample
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        near = cosine * sample + (1 - cosine ** 2) ** 0.5 * noise
        there, back = self._rank(sample, self.cells(near)), self._rank(near, self.cells(sample))
        # A pair is found if either vector visits the cell of the other.
        self.visits = 1 + int(np.quantile(np.minimum(there, back), recall, method="higher"))

    @staticmethod
    def _codebook(x: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
        """Centres of k-means."""
        book = x[rng.permutation(len(x))[:size]]
        for _ in range(12):
            own = ((book ** 2).sum(axis=1) - 2 * x @ book.T).argmin(axis=1)
            sums, rows = np.zeros_like(book), np.bincount(own, minlength=len(book))[:, None]
            np.add.at(sums, own, x)
            book = np.where(rows > 0, sums / np.maximum(rows, 1), book)
        return book

    def _distances(self, x: np.ndarray) -> list[np.ndarray]:
        return [(half ** 2).sum(axis=1)[:, None] - 2 * half @ book.T + (book ** 2).sum(axis=1)
                for half, book in zip((x[:, :self.cut], x[:, self.cut:]), self.books)]

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The cell that holds each vector."""
        first, second = self._distances(x)
        return first.argmin(axis=1) * len(self.books[1]) + second.argmin(axis=1)

    def _rank(self, x: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How many cells are nearer to each vector than the given one."""
        first, second = self._distances(x)
        i, j = np.divmod(cells, len(self.books[1]))
        rows = np.arange(len(x))
        second_at = second[rows, j]
        # second < second_at + (first_at - first), counted by one search per codeword of the first book
        limits = second_at[:, None] + (first[rows, i][:, None] - first)
        second.sort(axis=1)
        return np.array([np.searchsorted(s, limit).sum() for s, limit in zip(second, limits)])

    def traverse(self, x: np.ndarray) -> np.ndarray:
        """The nearest ``visits`` cells of each vector, nearest first."""
        out = np.zeros((len(x), min(self.visits, len(self.books[0]) * len(self.books[1]))), np.int32)
        for row, (d1, d2) in enumerate(zip(*self._distances(x))):
            o1, o2 = d1.argsort(kind="stable"), d2.argsort(kind="stable")
            d1, d2, o1, o2 = d1[o1].tolist(), d2[o2].tolist(), o1.tolist(), o2.tolist()
            heap = [(d1[0] + d2[0], 0, 0)]
            for k in range(out.shape[1]):
                _, i, j = heapq.heappop(heap)
                out[row, k] = o1[i] * len(o2) + o2[j]
                # Each pair of ranks has one predecessor, so none is visited twice.
                if j + 1 < len(o2):
                    heapq.heappush(heap, (d1[i] + d2[j + 1], i, j + 1))
                if j == 0 and i + 1 < len(o1):
                    heapq.heappush(heap, (d1[i + 1] + d2[0], i + 1, 0))
        return out


def train(vectors: DataFrame, cosine: float, largest: int) -> MultiIndex:
    """An index for labels of up to ``largest`` vectors (column ``embedding``), fitted on those of lowest random rank."""
    size = codewords(largest)
    rows = max(SAMPLE_ROWS, CODEWORD_ROWS * size)
    sample = vectors.select("node", "embedding").orderBy(F.xxhash64("node")).limit(rows).collect()
    return MultiIndex(unit_rows([r.embedding for r in sample]), cosine, size)


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Vectors of equal labels are linked when their cosine is at least ``cosine``.
    ``n_links`` counts the other vectors linked directly, repeated rows
    included, and ``component_id`` is the smallest id that links reach. Vectors
    with a null label, or that are null, empty, zero or hold a null or
    non-finite component, are linked with nothing, as are vectors of different
    lengths. Other columns are ignored.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    # Equal vectors meet first: a node is a distinct vector of a label, with its number of rows.
    nodes = written(_usable(rows).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("weight")).withColumn(
        "node", F.monotonically_increasing_id()), "vectors")
    labels = nodes.groupBy(F.size("embedding").alias("size"), "label").agg(F.count("*").alias("rows"))
    found = None
    for size, largest in labels.groupBy("size").agg(F.max("rows")).collect():
        own = nodes.filter(F.size("embedding") == size)
        links = _links(own, train(own, cosine, largest), cosine)
        found = links if found is None else found.unionByName(links)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    found = written(found, "vector-links")
    others = found.filter("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    roots = components(found.filter("n = 0").select("a", "b"))
    known = nodes.join(others, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = known.groupBy("root").agg(F.min("first_id").alias("smallest"))
    result = known.join(smallest, "root").select(
        "label", "embedding", (F.col("weight") - 1 + F.coalesce("n", F.lit(0))).alias("n"), "smallest")
    return rows.join(result, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("smallest", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links(nodes: DataFrame, index: MultiIndex, cosine: float) -> DataFrame:
    """Rows ``a, b, n``: n > 0 adds as many links to a, n = 0 is an edge that joins a and b.

    Cells with many vectors are split into blocks, and a query meets every
    block of the cells it visits, so no task holds more than a block of either.
    """
    placed_type = "node long, label int, weight long, embedding array<double>, home int, cells array<int>"
    placed_type = placed_type.replace("label int", f"label {nodes.schema['label'].dataType.simpleString()}")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = unit_rows(batch["embedding"])
                yield batch.assign(embedding=list(x), home=index.cells(x), cells=list(index.traverse(x)))

    placed = written(nodes.select("node", "label", "weight", "embedding").mapInPandas(place, placed_type), "placed")
    blocks = placed.groupBy("label", F.col("home").alias("cell")).agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    slot = lambda salt: F.pmod(F.xxhash64("node", F.lit(salt)), F.col("blocks")).cast("int")
    homes = placed.withColumn("cell", F.col("home")).join(blocks, ["label", "cell"]).select(
        "*", slot(0).alias("block"), F.lit(True).alias("at_home"), F.lit(0).alias("part"))
    homes = homes.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    guests = placed.withColumn("cell", F.explode("cells")).join(blocks, ["label", "cell"]).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(False).alias("at_home"),
        slot(1).alias("part"))

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        home, guest = group[group["at_home"]], group[~group["at_home"]]
        if home.empty or guest.empty:
            return pd.DataFrame({"a": [], "b": [], "n": []})
        g, h = np.nonzero(np.stack(guest["embedding"]) @ np.stack(home["embedding"]).T >= cosine)
        ids, own = guest["node"].to_numpy()[g], home["node"].to_numpy()[h]
        g, h, ids, own = (x[ids != own] for x in (g, h, ids, own))
        # If the other vector visits this one's home too, that meeting counts its side.
        visits, at = np.stack(home["cells"]), guest["home"].to_numpy()
        once = ~(visits[h] == at[g][:, None]).any(axis=1)
        count = pd.concat([pd.Series(home["weight"].to_numpy()[h], ids), pd.Series(guest["weight"].to_numpy()[g][once],
                                                                                 own[once])])
        count = count.groupby(level=0).sum()
        forest = spanning_forest(zip(ids.tolist(), own.tolist()))
        return pd.DataFrame({"a": [*count.index, *(a for a, _ in forest)], "b": [*count.index, *(b for _, b in forest)],
                             "n": [*count, *[0] * len(forest)]})

    return homes.select(*guests.columns).unionByName(guests).groupBy("label", "cell", "block", "part").applyInPandas(
        verify, "a long, b long, n long")
