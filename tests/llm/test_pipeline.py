"""The corpus pipeline from end to end on documents made up here."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _tables(spark, folder, rows, labels):
    docs = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA)
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline_decides_by_row(spark, tmp_path):
    """Invented words; "grumwort" is toxic. Copies lie under null ids and under an id that also has another text."""
    rng = np.random.default_rng(0)
    plain = lambda n=60: " ".join(f"w{x}" for x in rng.integers(0, 3000, n))
    rows = [(i, plain() + (" grumwort" * 3 if i % 3 == 0 else ""), "ab"[i % 2]) for i in range(240)]
    same, near = plain(), plain(200)
    rows += [(500, same, "a"), (None, same + " ", "a"), (501, same, "b"), (None, plain(), "a"), (501, plain(), "b"),
             (502, near, "a"), (None, near + " end", "b"), (None, None, "a")]
    folder = _tables(spark, tmp_path, rows, [(i, 1, int(i % 3 == 0)) for i in range(240)])
    found = corpus_pipeline.run(spark, folder).collect()
    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {tokens.decode(np.frombuffer(r.token_ids, "<u4").tolist(), skip_special_tokens=False) for r in found}
    assert not any("grumwort" in t for t in texts)
    assert len({t.strip() for t in texts} & {same}) <= 1 and len(texts & {near, near + " end"}) <= 1
    assert len(texts & {r[1] for r in rows if r[1]}) > 120

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stay = corpus_pipeline.remove_copies(spark, docs, folder)
    assert stay.columns == docs.columns and stay.filter(F.trim("text") == same).count() == 1
    assert stay.count() == len(rows) - 2
    left = corpus_pipeline.remove_near_duplicates(spark, docs, folder)
    assert left.filter(F.col("text").startswith(near)).count() == 1


def test_pipeline_without_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, tmp_path, [], [])).count() == 0
