"""Toxicity of whole documents from a small recurrent network over overlapping windows.

A text is read in units: words, and overlapping pieces of words that are very
long, such as whole sentences of a language that is written without spaces.
Every unit carries two kinds of input: how much more often toxic documents hold
the unit itself, and the same for the strongest of its character sequences at
any place. A bidirectional gated recurrent network reads a window of units,
attention pools its states, and the most toxic window decides the document.
Training is plain numpy on a bounded sample of labelled documents; since labels
belong to documents, each round trains on the window that the network so far
finds most toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.common import held_out, text_slices

WINDOW, STRIDE = 32, 24
HIDDEN = 8
GRAMS = (2, 4, 5, 6)  # lengths of the character sequences; the mark of a word's start counts as a character
INPUTS = 2 + len(GRAMS)
MIN_DOCS = 3  # documents that must hold a unit or character sequence before it counts
LONGEST, PIECE, STEP = 24, 9, 4  # longer words are read in pieces, which hold every sequence of up to 6 characters
REMEMBERED = 200_000  # units whose inputs a worker keeps
PAIRS = 250_000  # of documents and character sequences that are counted at once
BATCH, MIN_EPOCHS, MIN_STEPS = 128, 6, 200
MAX_TRAIN_DOCS = 2_000  # of each label
MAX_TRAIN_CHARS = 24_000_000  # of each label
PIECES, PIECE_CHARS = 100, 10_000  # what is learnt from a text that is longer than all of them
WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)*")


# Log odds that a document is toxic, by length of a character sequence (0: the whole unit) and the characters.
Evidence = dict[int, dict[str, float]]


def units(text: str) -> list[str]:
    """The words of a text in lower case, each with a mark of its start, and long words in overlapping pieces."""
    found = []
    for word in WORD.findall(text.lower()):
        if len(word) <= LONGEST:
            found.append("<" + word)
        else:
            found += [word[i:i + PIECE] for i in range(0, len(word) - PIECE + STEP, STEP)]
    return found


def sequences(unit: str, length: int) -> list[str]:
    """All character sequences of a length in a unit, or the unit itself for length 0."""
    return [unit[i:i + length] for i in range(len(unit) - length + 1)] if length else [unit]


def evidence(distinct: list[str], doc: np.ndarray, code: np.ndarray, toxic: np.ndarray,
             fold: np.ndarray) -> list[Evidence]:
    """What units and sequences tell about the documents that hold them: learnt from fold 0, from fold 1, from both.

    ``doc`` and ``code`` are the distinct pairs of a document and a place in ``distinct``, in order of the documents.
    """
    found: list[Evidence] = [{}, {}, {}]
    group = 2 * fold + toxic
    size = np.bincount(group, minlength=4).reshape(2, 2)
    for k in (0, *GRAMS):
        index: dict[str, int] = {}
        width = np.array([max(0, len(unit) - k + 1) if k else 1 for unit in distinct], int)
        flat = np.fromiter((index.setdefault(x, len(index)) for unit in distinct for x in sequences(unit, k)), np.int32)
        start = np.cumsum(width) - width
        seen = np.zeros(4 * len(index), np.int32)
        ends = np.cumsum(width[code])
        first = 0
        while first < len(code):
            last = np.searchsorted(ends, (ends[first - 1] if first else 0) + PAIRS, side="right")
            last = min(len(code), max(first + 1, np.searchsorted(doc, doc[min(last, len(doc) - 1)], side="right")))
            each = width[code[first:last]]
            at = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            item = flat[np.repeat(start[code[first:last]], each) + at]
            pairs = np.unique(np.repeat(doc[first:last], each) * len(index) + item)
            at, times = np.unique(group[pairs // len(index)] * len(index) + pairs % len(index), return_counts=True)
            seen[at] += times.astype(np.int32)
            first = last
        seen = seen.reshape(2, 2, -1)
        names = list(index)
        del index, flat
        for own, (clean, bad), (n0, n1) in zip(found, (*seen, seen.sum(axis=0)), (*size, size.sum(axis=0))):
            odds = np.log((bad + 0.5) / (n1 + 1)) - np.log((clean + 0.5) / (n0 + 1))
            own[k] = {names[i]: float(odds[i]) for i in np.flatnonzero((np.abs(odds) > 0.5) & (clean + bad >= MIN_DOCS))}
    return found


def unit_inputs(distinct: list[str], odds: Evidence) -> np.ndarray:
    """Inputs of each unit: halved log odds, of its strongest sequence for each length, and a constant."""
    columns = [[max([own.get(x, 0.0) for x in sequences(unit, k)], default=0.0) for unit in distinct]
               for k, own in odds.items()]
    return np.array([*columns, [2.0] * len(distinct)], np.float32).T / 2


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over texts of so many words that follow one another.

    Returns the text of each window and the word at each place, -1 past its end.
    """
    count = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(lengths)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    ends = np.cumsum(lengths)
    at = ((ends - lengths)[owner] + nth * STRIDE)[:, None] + np.arange(WINDOW)
    return owner, np.where(at < ends[owner][:, None], at, -1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class AttentiveGru:
    """Bidirectional gated recurrent network with attention pooling and one output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        new = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.weights = {"out": new(2 * HIDDEN), "attend": new(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for way in ("forth", "back"):
            self.weights |= {f"{way}_in": new(INPUTS, 3 * HIDDEN), f"{way}_own": new(HIDDEN, 3 * HIDDEN)}

    def _read(self, way: str, x: np.ndarray, mask: np.ndarray, keep: list | None) -> np.ndarray:
        """States by place and window; ``x`` has the projected inputs, ``keep`` gets what training needs."""
        own, h = self.weights[f"{way}_own"], np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.zeros((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)) if way == "forth" else range(len(x) - 1, -1, -1):
            hidden = h @ own
            gates = _sigmoid(x[t, :, :2 * HIDDEN] + hidden[:, :2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[t, :, 2 * HIDDEN:] + r * hidden[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((t, h, z, r, new, hidden[:, 2 * HIDDEN:]))
            h = np.where(mask[t][:, None], new + z * (h - new), h)
            states[t] = h
        return states

    def project(self, words: np.ndarray) -> dict[str, np.ndarray]:
        """What the inputs of words add to the gates, by direction."""
        return {way: words @ self.weights[f"{way}_in"] for way in ("forth", "back")}

    def logits(self, x: dict[str, np.ndarray], mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Output per window from projected inputs by place and window, where ``mask`` marks real words."""
        w, steps = self.weights, {way: None if keep is None else [] for way in x}
        states = np.concatenate([self._read(way, x[way], mask, steps[way]) for way in x], axis=2)
        score = np.where(mask, states @ w["attend"], -1e9)
        share = np.exp(score - score.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", share, states)
        if keep is not None:
            keep |= steps | {"states": states, "share": share, "pooled": pooled}
        return pooled @ w["out"] + w["bias"][0]

    def gradients(self, words: np.ndarray, mask: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss, by weight, from the inputs by place and window."""
        keep: dict = {}
        w = self.weights
        error = ((_sigmoid(self.logits(self.project(words), mask, keep)) - toxic) / len(toxic)).astype(np.float32)
        states, share = keep["states"], keep["share"]
        grads = {"out": error @ keep["pooled"], "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * w["out"]
        d_share = np.einsum("nh,tnh->tn", d_pooled, states)
        d_score = share * (d_share - (share * d_share).sum(axis=0))
        grads["attend"] = np.einsum("tn,tnh->h", d_score, states)
        d_states = share[:, :, None] * d_pooled + d_score[:, :, None] * w["attend"]
        for way, part in (("forth", slice(0, HIDDEN)), ("back", slice(HIDDEN, None))):
            own = w[f"{way}_own"]
            g_in, g_own = np.zeros_like(w[f"{way}_in"]), np.zeros_like(own)
            d = np.zeros((len(toxic), HIDDEN), np.float32)
            for t, h, z, r, new, own_new in reversed(keep[way]):
                d = d + d_states[t, :, part]
                live = d * mask[t][:, None]
                d_new = live * (1 - z) * (1 - new * new)
                d_z = live * (h - new) * z * (1 - z)
                d_r = d_new * own_new * r * (1 - r)
                g_in += words[t].T @ np.concatenate([d_z, d_r, d_new], axis=1)
                d_own = np.concatenate([d_z, d_r, d_new * r], axis=1)
                g_own += h.T @ d_own
                d = d - live + live * z + d_own @ own.T
            grads |= {f"{way}_in": g_in, f"{way}_own": g_own}
        return grads

    def fit(self, words: np.ndarray, mask: np.ndarray, toxic: np.ndarray, seed: int) -> None:
        """Adam over shuffled batches, for MIN_EPOCHS and at least MIN_STEPS."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square, step = {k: np.zeros_like(v) for k, v in self.weights.items()}, 0
        for _ in range(max(MIN_EPOCHS, -(-MIN_STEPS * BATCH // len(toxic)))):
            order = rng.permutation(len(toxic))
            for i in range(0, len(order), BATCH):
                batch, step = order[i:i + BATCH], step + 1
                for k, g in self.gradients(words[:, batch], mask[:, batch], toxic[batch]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.weights[k] -= (0.01 * mean[k] / (1 - 0.9 ** step)
                                        / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)


class ToxicityModel:
    """Evidence of units and character sequences, and the network that reads it."""

    def __init__(self, texts: list[str], toxic: list[int], rounds: int = 4):
        # Texts become numbers at once: a string for every word of the sample would fill the driver's memory.
        index: dict[str, int] = {}
        docs = [np.array([index.setdefault(u, len(index)) for u in units(t)], np.int32) for t in texts]
        labels = np.array([label for label, d in zip(toxic, docs) if len(d)], int)
        docs = [d for d in docs if len(d)]
        self.learnt = set(labels.tolist())
        self.net, self.odds, self.known = AttentiveGru(), {}, {}
        self.constant = None if 0 < labels.sum() < len(labels) else float(bool(labels.sum()))
        if self.constant is not None:
            return
        half = np.arange(len(docs)) % 2
        distinct, held = list(index), [np.unique(d) for d in docs]
        *halves, self.odds = evidence(distinct, np.repeat(np.arange(len(docs)), [len(x) for x in held]),
                                      np.concatenate(held), labels, half)
        # Each half is read with the evidence of the other, as unseen documents will be.
        table = np.concatenate([*(unit_inputs(distinct, halves[1 - k]) for k in (0, 1)), np.zeros((1, INPUTS), np.float32)])
        lengths = np.array([len(d) for d in docs])
        code = np.concatenate(docs) + (np.repeat(half, lengths) * len(distinct)).astype(np.int32)
        owner, at = windows(lengths)
        at = np.where(at < 0, -1, code[at])
        strength = table[:, :INPUTS - 1].max(axis=1)
        score = strength[at].max(axis=1).astype(float)
        for k in range(rounds):
            order = np.lexsort((-score, owner))
            top = order[np.diff(owner[order], prepend=-1) != 0]
            self.net.fit(table[at[top].T], at[top].T >= 0, labels[owner[top]].astype(np.float32), seed=k)
            score = self._window_scores(table, at)

    def _window_scores(self, table: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Output of windows over the rows of ``table``, whose last row (-1) is padding."""
        x, out = self.net.project(table), [np.zeros(0, np.float32)]
        for i in range(0, len(at), 2048):
            part = at[i:i + 2048].T
            out.append(self.net.logits({way: rows[part] for way, rows in x.items()}, part >= 0))
        return np.concatenate(out)

    def _inputs(self, distinct: list[str]) -> np.ndarray:
        """Inputs of each unit; those of earlier texts are remembered."""
        new = [u for u in distinct if u not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, distinct
        self.known |= zip(new, unit_inputs(new, self.odds))
        return np.stack([self.known[u] for u in distinct])

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic; 0 for a text without words."""
        docs = [units(t) for t in texts]
        lengths = np.array([len(d) for d in docs])
        if self.constant is not None:
            return np.where(lengths > 0, self.constant, 0.0)
        found = np.zeros(len(texts))
        if lengths.sum():
            code, distinct = pd.factorize(np.array([w for d in docs for w in d], dtype=object))
            table = np.concatenate([self._inputs(list(distinct)), np.zeros((1, INPUTS), np.float32)])
            owner, at = windows(lengths)
            at = np.where(at < 0, -1, code[at])
            np.maximum.at(found, owner, _sigmoid(self._window_scores(table, at).astype(float)))
        return found


def train(labelled: DataFrame) -> ToxicityModel:
    """A model from ``doc_id, text, toxic``, fitted on a sample of each label.

    It has at most MAX_TRAIN_DOCS documents and MAX_TRAIN_CHARS characters. Texts
    count whole, but of one with over a million characters evenly spread pieces do.
    """
    length = F.length("text")
    pieces = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda i: F.substring(
        F.col("text"), (i * length.cast("long") / PIECES).cast("int") + 1, F.lit(PIECE_CHARS)))
    text = F.when(length <= PIECES * PIECE_CHARS, F.col("text")).otherwise(F.array_join(pieces, " "))
    by_rank = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    so_far = by_rank.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    usable = labelled.filter(F.col("toxic").isin(0, 1) & F.col("text").isNotNull())
    sample = usable.select("doc_id", text.alias("text"), "toxic").withColumn("rank", F.row_number().over(by_rank)) \
        .withColumn("chars", F.sum(F.length("text")).over(so_far)) \
        .filter((F.col("rank") <= MAX_TRAIN_DOCS) & (F.col("chars") <= MAX_TRAIN_CHARS)).orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").collect()
    return ToxicityModel([r.text for r in sample], [r.toxic for r in sample])


def sampled_labels(labels: DataFrame) -> DataFrame:
    """At most twice MAX_TRAIN_DOCS of each label, none of them held out; every task passes on only its first rows."""
    usable = labels.filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    clean, toxic = (usable.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * MAX_TRAIN_DOCS)
                    for k in (0, 1))
    return clean.unionByName(toxic)


def train_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from ``doc_id, text`` and ``doc_id, toxic``, without the held-out fifth of the ids.

    Labels are sampled first, so only the texts of sampled labels are read on.
    Raises ValueError if there are labels of both kinds, but texts of one kind only.
    """
    chosen = sampled_labels(labels)
    model = train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    if len(model.learnt) == 1 and chosen.select("toxic").distinct().count() == 2:
        raise ValueError(f"labels of both kinds exist, but only documents labelled {model.learnt} have words")
    return model


def toxicity(text: Column, model: ToxicityModel, docs: DataFrame) -> Column:
    """Toxicity between 0 and 1 of a text column of ``docs``; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([shared.value.scores(part.tolist())
                                            for part in text_slices(texts, 2_000_000)] or [np.zeros(0)]))

    return score(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``, from all windows of the text.

    Texts without words score 0. Repeated ids stay separate rows, and other
    columns are ignored.
    """
    scored = docs.select(F.col(id_col).alias("doc_id"), held_out(F.col(id_col)).alias("held_out"),
                         toxicity(F.col(text_col), model, docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    return docs.filter(toxicity(F.col(text_col), model, docs) < 0.5)
