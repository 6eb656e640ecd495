"""Exact deduplication by chunk recipes.

Every text is stripped of blanks and cut at places that its own characters
choose, so a shared passage yields the same chunks wherever it stands. A chunk
is known by its digest, and one pass over the distinct chunk contents verifies
that no digest stands for two contents. From then on a document is the ordered
list of its chunk identifiers: documents are equal exactly when the lists are,
and only lists, never long texts, are shuffled to find the copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.common import BLANKS, ROW, numbered, written

# A cut falls after one of these letter triples, or after MAX_CHUNK characters.
CUT = "[aeio][nrst][^a-m]"
MIN_CHUNK, MAX_CHUNK = 1024, 8192


def stripped(text: Column) -> Column:
    """The text without blanks; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"{BLANKS}+", "")


def chunks(text: Column) -> Column:
    """The text as an array of content-defined chunks that join to the whole text."""
    pattern = f"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?(?<={CUT})|.{{1,{MAX_CHUNK}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _digest(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))


def verify_identifiers(pieces: DataFrame) -> None:
    """Fail if one digest stands for two chunk contents (columns ``digest`` and ``chunk``)."""
    clash = pieces.distinct().groupBy("digest").count().filter("count > 1").select("digest").head(1)
    if clash:
        raise ValueError(f"two chunks share the digest {bytes(clash[0].digest).hex()}")


def copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """One row per document with the document that stands for its group of copies.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts that are
    equal without blanks form a group; null counts as empty, so all empty texts
    are one group. The row with the most characters stays, then the smallest id
    (null ids last). Of rows that repeat both, exactly one stays. Other columns
    of ``docs`` are ignored. ``row_col`` names a column that tells rows apart, which
    the result then has as ``row``.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.length(text_col).alias("n_chars"),
                        stripped(F.col(text_col)).alias("body"),
                        (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"))
    pieces = texts.select(F.explode(chunks(F.col("body"))).alias("chunk"))
    verify_identifiers(pieces.select(_digest(F.col("chunk")).alias("digest"), "chunk"))
    recipes = written(texts.select(
        "doc_id", F.coalesce("n_chars", F.lit(0)).alias("n_chars"), F.sha2("body", 256).alias("text_sha256"),
        F.transform(chunks(F.col("body")), _digest).alias("recipe"), "row"), "recipes")
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    groups = recipes.groupBy("recipe").agg(best.alias("best"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256", *(["row"] if row_col else []))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                row_col: str | None = None) -> DataFrame:
    """The documents that stay, with all their columns.

    Every row is judged by itself, also where ids are null or repeat. ``row_col``
    names a column that tells rows apart; without one, all rows are written once more.
    """
    rows, key = (docs, row_col) if row_col else (numbered(docs), ROW)
    gone = copies(rows, id_col, text_col, key).filter("NOT kept").select(F.col("row").alias(key))
    return rows.join(gone, key, "left_anti").select(docs.columns)
