"""Token counts of whole documents without their token ids.

SentencePiece BPE never merges across the start of a run of spaces, so a text is
a list of independent pre-tokens: spaces and the characters up to the next
space. Each batch of documents becomes a table of pre-token frequencies per
document; every distinct pre-token is encoded once, its number of pieces is
joined to the frequencies, and the products are summed per document. Nothing is
shuffled, and no document's ids ever exist.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.common import text_slices

PRE_TOKENS = re.compile(r" +[^ ]*")
SPACE_MARK = "▁"


@lru_cache(maxsize=4)
def _processor(path: str) -> sentencepiece.SentencePieceProcessor:
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    if any(SPACE_MARK in name.lstrip(SPACE_MARK) for name in names) or pieces.encode("  a", out_type=str) \
            == pieces.encode("a", out_type=str):
        raise ValueError(f"{path}: pieces that hold inner spaces, or dropped spaces, rule out counting by pre-token")
    return pieces


def piece_counts(pre_tokens: list[str], path: str) -> np.ndarray:
    """Pieces of each pre-token; the model itself puts the first space back."""
    encoded = _processor(path).encode([t[1:] for t in pre_tokens], num_threads=1)
    return np.fromiter((len(ids) or 1 for ids in encoded), np.int64, len(pre_tokens))


def count_texts(texts: pd.Series, path: str) -> np.ndarray:
    """Tokens of each text."""
    found = [PRE_TOKENS.findall(f" {t}".replace(SPACE_MARK, " ")) if t else [] for t in texts]
    doc = np.repeat(np.arange(len(found)), [len(x) for x in found])
    if not len(doc):
        return np.zeros(len(found), np.int64)
    index: dict[str, int] = {}
    code = np.fromiter((index.setdefault(t, len(index)) for x in found for t in x), np.int64, len(doc))
    return np.bincount(doc, weights=piece_counts(list(index), path)[code], minlength=len(found)).astype(np.int64)


def token_count(text: Column, path: str) -> Column:
    """Number of tokens that the SentencePiece BPE model at ``path`` gives a text."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([count_texts(x, path) for x in text_slices(texts)] or [np.zeros(0, int)]))
    return count(text)


def count_documents(docs: DataFrame, path: str, limit: int = 4096,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    A null text counts as empty: no bytes, no tokens. Begin and end tokens are
    not counted. Repeated ids stay separate rows, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                          token_count(text, path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
