"""From raw documents to the token ids of a training mix.

Every stage is a function of ``(spark, docs, tables_dir)``, where ``docs`` is read
from Parquet; what it returns is written as Parquet and read again as the
documents of the next. Rows are known by their place in these files, so ids may
be null or repeat. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from runlens.llm.common import ROW, file_rows, written
from runlens.llm.queries import table, tokenizer_file


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity network rejects."""
    return toxicity.drop_toxic(docs, toxicity.train_on(docs, table(spark, tables_dir, "labels")))


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of the documents that are equal up to blanks."""
    return exact_dedup.drop_copies(file_rows(docs), row_col=ROW).drop(ROW)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of the documents that share at least 80% of their five-word shingles."""
    return near_dedup.drop_near_duplicates(file_rows(docs), row_col=ROW).drop(ROW)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target sizes."""
    return mixing.mixed_documents(file_rows(docs), row_col=ROW).drop(ROW)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document: ``doc_id, n_tokens, token_ids``."""
    encoded = bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
