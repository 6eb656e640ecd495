"""The operators over a folder of tables: functions of ``(spark, tables_dir)``.

They read ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet.
Vocabulary files are read from the folder that TOKENIZER_DIR names, which every
worker must see under the same path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import (
    bpe,
    exact_dedup,
    exact_search,
    language_id,
    lm_scores,
    mixing,
    near_dedup,
    token_counts,
    toxicity,
    vector_dedup,
    warc,
)
from runlens.llm.common import held_out


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents that are not held out."""
    docs = table(spark, tables_dir, "documents")
    model = language_id.train(docs.filter(~held_out(F.col("doc_id"))))
    return language_id.identify(docs, model)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that are not held out."""
    docs = table(spark, tables_dir, "documents")
    return toxicity.score_documents(docs, toxicity.train_on(docs, table(spark, tables_dir, "labels")))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and SentencePiece tokens of every document."""
    return token_counts.count_documents(table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return near_dedup.near_duplicates(table(spark, tables_dir, "documents"), words=2)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read these back and list their records."""
    records = warc.read_archives(warc.write_archives(table(spark, tables_dir, "pages")), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_lm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log probability per word of every document under a bigram model of all documents."""
    return lm_scores.score_documents(table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixing.mix(table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document as byte-level BPE, decode the ids again and sum up both."""
    encoded = bpe.encode_documents(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                   and_decoded=True)
    return encoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least 0.93."""
    return vector_dedup.near_vectors(table(spark, tables_dir, "embeddings"), cosine=0.93)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are equal up to blanks, and the one of each that stays."""
    return exact_dedup.copies(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors of highest inner product for every 50th vector."""
    return exact_search.best_matches(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
