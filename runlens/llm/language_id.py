"""Language identification by cross-parsing.

Labelled text of each language becomes a suffix automaton, which knows every
substring of it. An unknown text is cut greedily into the longest phrases that
the automaton has; text of the same language needs few, long phrases. The
phrase count times the bits that name a place in the training text estimates
the cross entropy, and the language with the fewest bits wins.

The automaton is a dense table, so many blocks of text are parsed at once, one
character step at a time, against every language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.common import held_out, text_slices

UNKNOWN = "und"
SYMBOLS = 64  # 0: between words, then the most frequent letters, OTHERS classes of rarer ones, and padding
OTHERS = 8
PAD = SYMBOLS - 1
BLOCK = 256
MAX_TRAIN_CHARS = 160_000  # over all languages
PASSAGE_CHARS = 400


@cache
def _folded() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: whether it is a letter, and its lower case if that is one character."""
    letter, lower = np.zeros(0x110000, bool), np.arange(0x110000, dtype=np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            letter[i] = True
            if len(low := c.lower()) == 1:
                lower[i] = ord(low)
    return letter, lower


def _code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters in lower case with 0 for each run of other characters, and the number per text."""
    letter, lower = _folded()
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    points = np.where(letter[points], lower[points], 0)
    keep = np.ones(len(points), bool)
    keep[1:] = (points[1:] != 0) | (points[:-1] != 0) | (owner[1:] != owner[:-1])
    return points[keep], np.bincount(owner[keep], minlength=len(texts))


def suffix_automaton(symbols: np.ndarray) -> np.ndarray:
    """A table of ``2 * next state + new phrase`` by state and symbol; state 0 has the empty string.

    Where a state cannot go on with a symbol, a new phrase starts with it.
    """
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols.tolist():
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p != -1 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p != -1:
            q = moves[p][c]
            if length[q] != length[p] + 1:
                clone = len(moves)
                moves.append(dict(moves[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p != -1 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
                link[q] = clone
                q = clone
            link[new] = q
        last = new
    start = np.ones(SYMBOLS, np.int32)
    for c, state in moves[0].items():
        start[c] = 2 * state + 1
    table = np.tile(start, (len(moves), 1))
    for state, go in enumerate(moves):
        table[state, list(go)] = [2 * to for to in go.values()]
    table[:, PAD] = 0
    return table


class CrossParser:
    """Suffix automata of labelled texts, one per language."""

    def __init__(self, texts: dict[str, list[str]]):
        per_language = MAX_TRAIN_CHARS // max(1, len(texts))
        raw = {lang: _code_points(own)[0][:per_language] for lang, own in texts.items()}
        raw = {lang: points for lang, points in sorted(raw.items()) if points.any()}
        seen = Counter(np.concatenate([*raw.values(), np.zeros(0, np.uint32)]).tolist())
        seen.pop(0, None)
        self.alphabet = [c for c, _ in seen.most_common(PAD - 1 - OTHERS)]
        self.languages = list(raw)
        tables = [suffix_automaton(self._symbols(points)) for points in raw.values()]
        self.starts = np.cumsum([0, *(t.size for t in tables)])[:-1]
        self.table = np.concatenate([t.ravel() for t in tables]) if tables else np.zeros(0, np.int32)
        self.phrase_bits = np.array([np.log2(len(points) + SYMBOLS) for points in raw.values()])

    def _symbols(self, points: np.ndarray) -> np.ndarray:
        """Symbols of folded code points; rare letters share a symbol with their neighbours in Unicode."""
        out = np.where(points == 0, 0, PAD - OTHERS + (points >> 7) % OTHERS).astype(np.uint8)
        known = np.array(sorted(self.alphabet), np.uint32)
        if len(known):
            at = np.searchsorted(known, points).clip(max=len(known) - 1)
            out = np.where(known[at] == points, at + 1, out).astype(np.uint8)
        return out

    def bits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits that each text needs in each language, and whether it has a letter."""
        points, lengths = _code_points(texts)
        symbols, ends = self._symbols(points), np.cumsum(lengths)
        blocks = -(-lengths // BLOCK)
        owner = np.repeat(np.arange(len(texts)), blocks)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        at = (np.repeat(ends - lengths, blocks) + nth * BLOCK)[None, :] + np.arange(BLOCK)[:, None]
        steps = np.where(at < ends[owner], symbols[np.minimum(at, max(0, len(symbols) - 1))], PAD).astype(np.int32)
        bits = np.zeros((len(texts), len(self.languages)))
        for k, start in enumerate(self.starts):
            table = self.table[start:]
            state, phrases = np.zeros(len(owner), np.int32), np.ones(len(owner), np.int32)
            for step in steps:
                move = table[state * SYMBOLS + step]
                phrases += move & 1
                state = move >> 1
            bits[:, k] = np.bincount(owner, phrases, len(texts)) * self.phrase_bits[k]
        has_letter = np.bincount(np.repeat(np.arange(len(texts)), lengths), points != 0, len(texts)) > 0
        return bits, has_letter

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and how much of the probability it holds."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bits, known = self.bits(texts)
        best = bits.argmin(axis=1)
        score = 1 / np.exp2(-(bits - bits.min(axis=1, keepdims=True)).clip(max=1000)).sum(axis=1)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, known)], np.where(known, score, 0.0)


def train(labelled: DataFrame) -> CrossParser:
    """A model from ``doc_id, text, lang``, fitted on a bounded sample.

    Of each language it takes passages of PASSAGE_CHARS characters from the
    documents of lowest random rank, MAX_TRAIN_CHARS characters in total.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    languages = max(1, usable.select("lang").distinct().count())
    passages = max(1, 2 * MAX_TRAIN_CHARS // languages // PASSAGE_CHARS)
    by_rank = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "passage")
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - PASSAGE_CHARS) / 2).cast("int"))
    sample = usable.select("doc_id", "lang", F.substring("text", middle, F.lit(PASSAGE_CHARS)).alias("passage")) \
        .withColumn("rank", F.row_number().over(by_rank)).filter(F.col("rank") <= passages)
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "rank").collect():
        texts.setdefault(row.lang, []).append(row.passage + " ")
    return CrossParser(texts)


def identify(docs: DataFrame, model: CrossParser, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs``, from whole texts.

    Texts that are null or have no letter are UNKNOWN with score 0, as is every
    text if the model saw no labelled one. Repeated ids stay separate rows, and
    other columns are ignored. Of equally good languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [shared.value.predict(part.tolist()) for part in text_slices(texts, 2_000_000)]
            yield pd.DataFrame({"lang": [x for langs, _ in parts for x in langs],
                                "score": [float(x) for _, scores in parts for x in scores]})

    rows = docs.select(F.col(id_col).alias("doc_id"), predict(F.coalesce(F.col(text_col), F.lit(""))).alias("found"))
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"),
                       F.col("found.score").alias("score"))
