"""Stupid-backoff language model scores of documents, from counts over all documents.

The score of a word after another is the share of the bigram among all
bigrams with the first word, if another document has the bigram too; otherwise
it backs off to BACKOFF times the word's share of all words. A document scores
the mean logarithm over its words.

Counts live in tables partitioned by the hash of the second word, and every
document's bigrams are sent to the partition that counts them, packed by slices
of text so that the shuffle carries arrays instead of rows. A word that takes
more than HOT_SHARE of the text, or more than HOT_ROWS of its words, is counted
beforehand; its bigrams spread over all partitions. Such words are few, one in
HOT_ROWS of a very large text at most, so their counts go to every task.

So do the counts of bigrams that are as frequent themselves: they are
scored where their text is read and sent nowhere, so no partition grows with
one bigram. A sample of the text names the candidates, which are then counted in
all of it. A bigram that the sample misses is scored by its partition, with the
same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.common import text_slices, written
from runlens.llm.hashing import BASE, mix64, word_hashes

BACKOFF = 0.4
HOT_SHARE = 1e-5
HOT_ROWS = 5_000_000  # no word or bigram that is more frequent is counted in one partition
SAMPLE_STEP = 100  # one of so many bigrams is sampled
PART_WORDS = 1_000_000
WORD_BITS = np.uint64(16)  # words are known by the upper 48 bits of their hash; 0 stands for a text's start
START = np.uint64(0)


def hot_limit(total: float) -> float:
    """The count above which a word or bigram is frequent in a text of ``total`` words."""
    return min(HOT_SHARE * total, HOT_ROWS)


def _bigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and second words, the text that each bigram is from, and the number of words per text."""
    words, ends = word_hashes(texts)
    lengths = np.diff(ends, prepend=0)
    second = words >> WORD_BITS
    first = np.concatenate([[START], second])[:-1]
    first[(ends - lengths)[lengths > 0]] = START
    return first, second, np.repeat(np.arange(len(texts), dtype=np.uint32), lengths), lengths


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of bigrams that fit a signed column."""
    return mix64(second * BASE + first) >> np.uint64(1)


def word_counts(texts: DataFrame) -> DataFrame:
    """``sampled, word, n`` over a column ``text``, with the number of texts as count of the start.

    Where ``sampled`` is true, ``word`` is a bigram and ``n`` its count in the sample.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                first, second, _, lengths = _bigrams(part.tolist())
                word, n = np.unique(np.concatenate([second, np.full((lengths > 0).sum(), START)]), return_counts=True)
                yield pd.DataFrame({"sampled": False, "word": word.astype(np.int64), "n": n})
                if len(second):
                    some = np.random.default_rng(len(second)).integers(0, len(second), -(-len(second) // SAMPLE_STEP))
                    pair, n = np.unique(_pairs(first[some], second[some]), return_counts=True)
                    yield pd.DataFrame({"sampled": True, "word": pair.astype(np.int64), "n": n})

    return written(texts.select("text").mapInPandas(count, "sampled boolean, word long, n long").groupBy(
        "sampled", "word").agg(F.sum("n").alias("n")), "words")


def frequent_bigrams(texts: DataFrame, counts: DataFrame, total: float) -> HotWords:
    """Bigrams that are frequent among all ``total`` words, counted in the whole column ``text``."""
    sample = counts.filter("sampled")
    least = hot_limit(total) / max(total, 1) / 2 * float(sample.agg(F.sum("n")).first()[0] or 0)
    names = [r.word for r in sample.filter(F.col("n") > least).select("word").collect()]
    shared = texts.sparkSession.sparkContext.broadcast(np.sort(np.array(names, np.uint64)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        candidates = shared.value
        n = np.zeros(len(candidates), np.int64)
        for batch in batches:
            for part in text_slices(batch["text"]):
                pair = _pairs(*_bigrams(part.tolist())[:2])
                at = np.searchsorted(candidates, pair).clip(max=len(candidates) - 1)
                n += np.bincount(at[candidates[at] == pair], minlength=len(n))
        yield pd.DataFrame({"pair": candidates[n > 0].astype(np.int64), "n": n[n > 0]})

    if not names:
        return HotWords([], [])
    found = texts.select("text").mapInPandas(count, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n")).filter(F.col("n") > hot_limit(total)).collect()
    return HotWords([r.pair for r in found], [r.n for r in found])


def _six_bytes(x: np.ndarray) -> bytes:
    return x.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _from_six(data: bytes) -> np.ndarray:
    six = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return np.pad(six, ((0, 0), (0, 2))).view("<u8").ravel()


class HotWords:
    """Sorted frequent words, or bigrams, with their counts."""

    def __init__(self, words: list[int], counts: list[int]):
        order = np.argsort(np.array(words, np.uint64))
        self.words, self.counts = np.array(words, np.uint64)[order], np.array(counts, float)[order]

    def count(self, words: np.ndarray) -> np.ndarray:
        """Count of each word, 0 if it is not frequent."""
        if not len(self.words):
            return np.zeros(len(words))
        at = np.searchsorted(self.words, words).clip(max=len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at], 0.0)


def _hot_logs(texts: list[str], total: float, hot: HotWords, pairs: HotWords) -> tuple[np.ndarray, np.ndarray]:
    """Number of words, and sum of logarithms over frequent bigrams, of each text."""
    first, second, owner, lengths = _bigrams(texts)
    pair = _pairs(first, second)
    seen = pairs.count(pair)
    at = seen > 0
    first, second, owner, pair, seen = first[at], second[at], owner[at], pair[at], seen[at]
    _, own_of, own = np.unique(mix64(pair * BASE + owner), return_inverse=True, return_counts=True)
    # Both words of a frequent bigram are frequent.
    logs = np.where(seen > own[own_of], np.log(seen) - np.log(hot.count(first)),
                    np.log(BACKOFF * hot.count(second) / total))
    return lengths, np.bincount(owner, logs, minlength=len(texts))


def _packed(texts: list[str], parts: int, hot: HotWords,
            pairs: HotWords) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
    """All but frequent bigrams by partition: second words with their runs, first words, and their texts."""
    first, second, owner, _ = _bigrams(texts)
    rare = pairs.count(_pairs(first, second)) == 0
    first, second, owner = first[rare], second[rare], owner[rare]
    spread = np.where(hot.count(second) > 0, first, START)
    part = (mix64(second * BASE + spread) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((second, part))
    second, first, owner, part = second[order], first[order], owner[order], part[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
    for a, b in zip(cuts[:-1], cuts[1:]):
        run = np.flatnonzero(np.diff(second[a:b], prepend=second[a] + np.uint64(1)))
        yield (int(part[a]), _six_bytes(second[a:b][run]), np.diff(run, append=b - a).astype("<u4").tobytes(),
               _six_bytes(first[a:b]), owner[a:b].tobytes())


def _score_part(group: pd.DataFrame, total: float, hot: HotWords) -> pd.DataFrame:
    """Sums of logarithms by slice and text; where the first word's count is elsewhere, ``word`` asks for it."""
    second = np.concatenate([np.repeat(_from_six(w), np.frombuffer(n, "<u4")) for w, n in zip(group["second"], group["runs"])])
    first = np.concatenate([_from_six(x) for x in group["first"]])
    texts = [np.frombuffer(x, "<u4") for x in group["texts"]]
    piece = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    text = (piece.astype(np.uint64) << np.uint64(32)) | np.concatenate(texts)

    pair = mix64(second * BASE + first)
    _, pair, seen = np.unique(pair, return_inverse=True, return_counts=True)
    _, own_of, own = np.unique(mix64(pair.astype(np.uint64) * BASE + text), return_inverse=True, return_counts=True)
    elsewhere = seen[pair] > own[own_of]
    _, word, here = np.unique(second, return_inverse=True, return_counts=True)
    frequent = hot.count(second)
    second_count = np.where(frequent > 0, frequent, here[word])
    first_count = hot.count(first)
    logs = np.where(elsewhere, np.log(seen[pair]) - np.log(np.maximum(first_count, 1)),
                    np.log(BACKOFF * second_count / total))

    distinct, at = np.unique(text, return_inverse=True)
    known = pd.DataFrame({"slice": distinct >> np.uint64(32), "text": distinct & np.uint64(0xFFFFFFFF),
                          "logs": np.bincount(at, logs), "word": None})
    asked = elsewhere & (first_count == 0)
    open_words = pd.DataFrame({"slice": piece[asked], "text": text[asked] & np.uint64(0xFFFFFFFF), "logs": 0.0,
                               "word": first[asked].astype(np.int64)})
    out = pd.concat([known.astype({"word": "Int64"}), open_words.astype({"word": "Int64"})])
    return out.assign(slice=group["slice"].to_numpy()[out["slice"].to_numpy(int)]).astype({"text": "int64"})


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, log_score`` for every row of ``docs``, from whole texts.

    ``log_score`` is the mean natural logarithm per word, null for a text
    without words (null, empty, blank). Repeated ids stay separate rows, and a
    repeated row counts as another document. Other columns are ignored. ``docs``
    is read several times and must keep its rows in the same order and
    partitions, as tables in files do.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sampled = word_counts(texts)
    counts = sampled.filter("NOT sampled").select("word", "n")
    total = float(counts.filter("word <> 0").agg(F.sum("n")).first()[0] or 0)
    frequent = counts.filter(F.col("n") > hot_limit(total)).collect()
    hot = docs.sparkSession.sparkContext.broadcast(HotWords([r.word for r in frequent], [r.n for r in frequent]))
    pairs = docs.sparkSession.sparkContext.broadcast(frequent_bigrams(texts, sampled, total))
    parts = int(total // PART_WORDS) + 1

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch["text"]):
                rows = pd.DataFrame(_packed(part.tolist(), parts, hot.value, pairs.value),
                                    columns=["part", "second", "runs", "first", "texts"])
                yield rows.assign(slice=number)
                number += 1

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch["text"]):
                n_words, logs = _hot_logs(part.tolist(), total, hot.value, pairs.value)
                yield pd.DataFrame({"doc_id": batch["doc_id"].loc[part.index], "slice": number,
                                    "text": np.arange(len(part)), "n_words": n_words, "hot_logs": logs})
                number += 1

    packed = texts.mapInPandas(pack, "part long, second binary, runs binary, first binary, texts binary, slice long")
    scored = written(packed.groupBy("part").applyInPandas(
        lambda group: _score_part(group, total, hot.value), "slice long, text long, logs double, word long"), "scores")
    late = scored.filter("word IS NOT NULL").join(counts, "word").select("slice", "text", (-F.log("n")).alias("logs"))
    sums = scored.filter("word IS NULL").select("slice", "text", "logs").unionByName(late).groupBy(
        "slice", "text").agg(F.sum("logs").alias("logs"))
    names = texts.mapInPandas(name, f"doc_id {id_type}, slice long, text long, n_words long, hot_logs double")
    logs = F.col("hot_logs") + F.coalesce("logs", F.lit(0.0))
    return names.join(sums, ["slice", "text"], "left").select(
        "doc_id", "n_words", F.when(F.col("n_words") > 0, logs / F.col("n_words")).alias("log_score"))
