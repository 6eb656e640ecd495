"""Hard negatives: vectors of another label that are almost as close to an anchor as its positives.

Every vector keeps a short code: the signs of its components after a random
rotation into a longer space, and how well the code's direction is aligned with
the vector. An anchor's product with a code is a handful of bit counts. What the
code doesn't say is the part of the vector at right angles to it, whose length
the alignment gives, so by Cauchy and Schwarz the true score lies in an interval
around the estimate for certain. Only vectors whose interval reaches the wanted
scores are scored, in exact integers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.common import written
from runlens.llm.vector_blocks import first_of_equals, integer_rows, matrix, meet, packed, real_id

CODE_BITS = 8  # per component, at least
QUERY_BITS = 6  # per place of a rotated anchor
SLICE = 32  # anchors that are compared with a block at once
NONE = -1  # a score that no negative can match, for anchors with fewer positives than others


def _mix(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the rows; its own inverse."""
    count, length, step = *x.shape, 1
    while step < length:
        x = x.reshape(count, -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(count, length) / length ** 0.5


def _signs(length: int) -> np.ndarray:
    return np.random.default_rng(length).choice([-1.0, 1.0], (3, length))


def rotate(x: np.ndarray) -> np.ndarray:
    """The rows in a space of CODE_BITS times as many dimensions, turned at random; lengths and angles stay."""
    length = max(64, 1 << (CODE_BITS * x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, length - x.shape[1])))
    for signs in _signs(length):
        x = _mix(x * signs)
    return x


def rotate_back(x: np.ndarray, dims: int) -> np.ndarray:
    for signs in _signs(x.shape[1])[::-1]:
        x = _mix(x) * signs
    return x[:, :dims]


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


def _unit(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    length = np.linalg.norm(x.astype(float), axis=1)
    return x / np.maximum(length, 1e-300)[:, None], length


def encode(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Codes of integer vectors: signs, length, the code's own length in vector space and its alignment."""
    unit, length = _unit(vectors)
    turned = rotate(unit) > 0
    code = rotate_back(np.where(turned, 1.0, -1.0) / turned.shape[1] ** 0.5, vectors.shape[1])
    inside = np.maximum(np.linalg.norm(code, axis=1), 1e-9)
    return {"vector": vectors, "bits": _words(turned), "length": length, "inside": inside,
            "aligned": ((code * unit).sum(axis=1) / inside).clip(-1, 1)}


def intervals(anchors: np.ndarray, codes: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of anchors with coded vectors, and how far off they may be."""
    unit, length = _unit(anchors)
    turned = rotate(unit)
    least = turned.min(axis=1, keepdims=True)
    step = np.maximum(np.ptp(turned, axis=1, keepdims=True), 1e-9) / (2 ** QUERY_BITS - 1)
    level = np.rint((turned - least) / step).astype(np.uint8)
    missed = np.linalg.norm(turned - least - step * level, axis=1, keepdims=True)
    count = lambda words: np.bitwise_count(words).sum(axis=-1, dtype=np.int64)
    inside = sum(count(codes["bits"] & _words(level >> k & 1)[:, None]) << k for k in range(QUERY_BITS))
    above = 2 * (least * count(codes["bits"]) + step * inside) - turned.shape[1] * least \
        - step * level.sum(axis=1, keepdims=True, dtype=np.int64)
    along = above / turned.shape[1] ** 0.5 / codes["inside"]
    off = missed / codes["inside"]
    across = np.sqrt(1 - (np.abs(along) - off).clip(0, 1) ** 2) * np.sqrt(1 - codes["aligned"] ** 2)
    both = length[:, None] * codes["length"]
    return both * codes["aligned"] * along, both * (np.abs(codes["aligned"]) * off + across + 1e-9) + 1e-6


def _best(found: np.ndarray, scores: np.ndarray, block: dict[str, np.ndarray], k: int) -> np.ndarray:
    """Places in ``found`` of the k best scores, ties by id."""
    return np.lexsort((block["row"][found], block["id"][found], -scores))[:k]


def _positives(k: int):
    def search(anchors: dict[str, np.ndarray], block: dict[str, np.ndarray]) -> pd.DataFrame:
        """The best k other vectors of a block for each anchor."""
        out = []
        for i in range(0, len(anchors["row"]), SLICE):
            estimate, off = intervals(anchors["vector"][i:i + SLICE], block)
            for a, (near, error) in enumerate(zip(estimate, off), i):
                others = np.flatnonzero(block["row"] != anchors["row"][a])
                score = lambda rows: block["vector"][rows] @ anchors["vector"][a]
                if len(others) > k:
                    # The scores of the k best estimates are a floor that others must be able to reach.
                    first = others[np.argpartition(-near[others], k)[:k]]
                    others = others[(near + error)[others] >= score(first).min()]
                scores = score(others)
                best = _best(others, scores, block, k)
                out.append(pd.DataFrame({"anchor": anchors["row"][a], "row": block["row"][others[best]],
                                         "id": block["id"][others[best]], "score": scores[best]}))
        return pd.concat(out)
    return search


def _negatives(k: int, low: int, high: int):
    def search(anchors: dict[str, np.ndarray], block: dict[str, np.ndarray]) -> pd.DataFrame:
        """The best k vectors of a block for each anchor and positive, among those of another label in range."""
        out = []
        for i in range(0, len(anchors["row"]), SLICE):
            estimate, off = intervals(anchors["vector"][i:i + SLICE], block)
            for a, (near, error) in enumerate(zip(estimate, off), i):
                positive = anchors["scores"][a]
                least, most = -(-low * positive // 100), high * positive // 100
                reached = np.zeros(len(near), bool)
                for x, y in set(zip(least.tolist(), most.tolist())):
                    reached |= (near + error >= x) & (near - error <= y) & (x <= y)
                others = np.flatnonzero(reached & (block["label"] != anchors["label"][a]))
                scores = block["vector"][others] @ anchors["vector"][a]
                for turn in range(len(positive)):
                    within = np.flatnonzero((scores >= least[turn]) & (scores <= most[turn]))
                    best = within[_best(others[within], scores[within], block, k)]
                    out.append(pd.DataFrame({"anchor": anchors["row"][a], "turn": turn + 1,
                                             "row": block["row"][others[best]], "id": block["id"][others[best]],
                                             "score": scores[best]}))
        return pd.concat(out)
    return search


def _coded(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    return {name: rows[name].to_numpy() for name in ("row", "id", "label")} | encode(matrix(rows["vector"]))


def _asking(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    own = {"row": rows["row"].to_numpy(), "label": rows["label"].to_numpy(), "vector": matrix(rows["vector"])}
    return own | ({"scores": matrix(rows["scores"])} if "scores" in rows else {})


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80,
                   high: int = 100, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows that ``is_anchor`` holds for; their positives are the
    ``positives`` best other rows of the same label (all, if fewer). For each
    positive, the ``negatives`` best rows of other labels follow that score at
    least ``low`` and at most ``high`` hundredths of the positive's score.
    Components count as floor(scale * x), so scores are exact integers; ties go
    to the smaller id, null last. Rows with a null label, or a vector that is
    null or holds a null or non-finite component, take no part, vectors of
    different lengths don't meet, and repeated rows are rows of their own. Labels
    are integers. Other columns are ignored.
    """
    labelled = vectors.filter(F.col(label_col).isNotNull())
    rows = integer_rows(labelled, scale, id_col, vector_col, label=F.col(label_col).cast("long"),
                        is_anchor=F.coalesce(is_anchor, F.lit(False)))
    anchors = rows.filter("is_anchor").drop("is_anchor")
    rows = written(first_of_equals(rows.drop("is_anchor"), max(positives + 1, negatives), "label"), "distinct-vectors")
    same = ["dims", "label"]
    found = meet(packed(anchors, same, _asking), packed(rows, same, _coded), same, _positives(positives),
                 "anchor long, row long, id long, score long")
    turn = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id", "row"))
    pairs = written(found.withColumn("turn", turn).filter(F.col("turn") <= positives), "positives")

    scores = pairs.groupBy("anchor").pivot("turn", list(range(1, positives + 1))).agg(F.first("score"))
    scores = scores.select(F.col("anchor").alias("row"), F.array(
        *(F.coalesce(F.col(str(t)), F.lit(NONE)) for t in range(1, positives + 1))).alias("scores"))
    near = meet(packed(anchors.join(scores, "row"), ["dims"], _asking), packed(rows, ["dims"], _coded), ["dims"],
                _negatives(negatives, low, high), "anchor long, turn int, row long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "turn").orderBy(F.desc("score"), "id", "row"))
    near = near.select("anchor", "turn", F.col("id").alias("negative"), F.col("score").alias("negative_score"),
                       rank.alias("rank")).filter(F.col("rank") <= negatives)
    return near.join(pairs.select("anchor", "turn", "id", F.col("score").alias("positive_score")), ["anchor", "turn"]) \
        .join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor").select(
        real_id("anchor_id").alias("anchor_id"), real_id("id").alias("positive_id"), "rank",
        real_id("negative").alias("negative_id"), "positive_score", "negative_score")
