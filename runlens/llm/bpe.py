"""Byte-level BPE encoding and decoding, with long texts encoded in parallel pieces.

A document up to ``piece_chars`` characters is encoded in one go. A longer one
is cut into pieces that different tasks encode. Neighbouring pieces are then
concatenated pairwise, level by level: around each join a window of tokens is
encoded anew and grows until its outer halves repeat the tokens of both sides
exactly. Byte-pair tokens are a valid encoding if and only if every adjacent
pair is, so such agreement makes the joined list the encoding of the whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern of byte-level BPE vocabularies with 50,257 ids.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 32_768
FIRST_WINDOW = 16


class ByteBpe:
    """A byte-level BPE vocabulary file in JSON form, with its special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.codec = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.bytes_of = {i: token for token, i in ranks.items()} | {i: s.encode() for s, i in special.items()}

    def encode(self, text: str) -> np.ndarray:
        return self.codec.encode_to_numpy(text, allowed_special="all").astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self.codec.decode(ids.tolist())

    def _text_start(self, token: int) -> bool:
        """Whether the token starts with a whole character."""
        return self.bytes_of[token][0] & 0xC0 != 0x80

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The encoding of two texts written one after the other, from their encodings."""
        size = FIRST_WINDOW
        while True:
            a, b = max(0, len(left) - size), min(len(right), size)
            while a and not self._text_start(int(left[a])):
                a -= 1
            while b < len(right) and not self._text_start(int(right[b])):
                b += 1
            window = self.encode(self.decode(np.concatenate([left[a:], right[:b]])))
            half = size // 2
            if (a == 0 or np.array_equal(window[:half], left[a:a + half])) and (
                    b == len(right) or np.array_equal(window[-half:], right[b - half:b])):
                return np.concatenate([left[:a], window, right[b:]])
            size *= 2

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        while len(parts) > 1:
            parts = [self.join(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i]
                     for i in range(0, len(parts), 2)]
        return parts[0]


@lru_cache(maxsize=4)
def vocabulary(path: str) -> ByteBpe:
    return ByteBpe(path)


def encoded(text: Column, path: str, and_decoded: bool = False) -> Column:
    """``ids`` of a text as little-endian unsigned 32-bit integers, and ``text`` decoded from them if asked for."""
    @F.pandas_udf("ids binary, text string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = vocabulary(path)
        for texts in batches:
            ids = [bpe.encode(t) for t in texts]
            yield pd.DataFrame({"ids": [x.tobytes() for x in ids],
                                "text": [bpe.decode(x) if and_decoded else None for x in ids]}, dtype=object)
    return encode(text)


def decoded(ids: Column, path: str) -> Column:
    """The text of token ids as :func:`encoded` returns them."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = vocabulary(path)
        for rows in batches:
            yield pd.Series([bpe.decode(np.frombuffer(x, "<u4")) for x in rows], dtype=object)
    return decode(ids)


def encode_documents(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                     piece_chars: int = PIECE_CHARS, and_decoded: bool = False) -> DataFrame:
    """``doc_id, token_ids, decoded`` of every document, whole texts, one row per row of ``docs``.

    ``decoded`` is the text that the ids stand for, or null if not asked for.

    ``path`` names the vocabulary file, which every worker must be able to read.
    Special tokens that a text spells out become their ids; none are added. A
    null text counts as empty and has no tokens. Repeated ids stay separate
    rows, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    short = texts.filter(F.length("text") <= piece_chars).select(
        "doc_id", encoded(F.col("text"), path, and_decoded).alias("found")).select(
        "doc_id", F.col("found.ids").alias("token_ids"), F.col("found.text").alias("decoded"))

    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(piece_chars))
    pieces = (texts.filter(F.length("text") > piece_chars)
              .withColumn("row", F.monotonically_increasing_id())
              .select("row", "doc_id", F.posexplode(F.transform(
                  starts, lambda s: F.substring("text", s + 1, F.lit(piece_chars)))).alias("pos", "piece"))
              .repartition("row", "pos")
              .select("row", "doc_id", "pos", encoded(F.col("piece"), path)["ids"].alias("ids")))

    def concatenate(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        bpe = vocabulary(path)
        ids = bpe.join_all([np.frombuffer(x, "<u4") for x in rows["ids"]])
        return pd.DataFrame({"doc_id": rows["doc_id"].iloc[:1], "token_ids": [ids.tobytes()],
                             "decoded": [bpe.decode(ids) if and_decoded else None]})

    return short.unionByName(pieces.groupBy("row").applyInPandas(concatenate, short.schema))
