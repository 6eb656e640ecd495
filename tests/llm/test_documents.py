"""The document operators against plain Python, on small texts made up here."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runlens.llm import bpe, exact_dedup, language_id, lm_scores, mixing, near_dedup, token_counts, toxicity

BPE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LONG = " ".join(f"word{i * i % 97} and{i}" for i in range(3000))
TEXTS = ["One small text.", "One  small\ttext. ", "One small text.", "", None, " \n ", "x", "<|endoftext|> a", "▁ a  b ",
         "日本語の文章がここにある。" * 40, "aaaa" * 700, "it's!'s  \n\n 'tis" * 50, "é naïve 👍🏽", LONG, LONG + " end", LONG]


@pytest.fixture(scope="module")
def docs(spark):
    # ``kept`` and ``row`` clash with names that the operators use; the last id repeats a row.
    rows = [(i, t, "a" if i % 3 else None, "kept", i) for i, t in enumerate(TEXTS)] + [(15, LONG, None, "kept", 15)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, row int")


def _bare(text):
    return re.sub(r"[\x20\x09-\x0d]", "", text or "")


def test_exact_copies(docs):
    found = exact_dedup.copies(docs).collect()
    rows = [(i, t or "") for i, t in enumerate(TEXTS)] + [(15, LONG)]
    for r in found:
        group = [(i, t) for i, t in rows if _bare(t) == _bare(TEXTS[r.doc_id])]
        assert (r.keep_id, r.group_size) == (min(group, key=lambda x: (-len(x[1]), x[0]))[0], len(group))
        assert r.text_sha256 == hashlib.sha256(_bare(TEXTS[r.doc_id]).encode()).hexdigest()
    assert sum(r.kept for r in found) == len({_bare(t) for t in TEXTS})
    stay = exact_dedup.drop_copies(docs)
    assert stay.columns == docs.columns and stay.count() == len({_bare(t) for t in TEXTS})


def test_chunks_join_to_the_text_and_clashing_digests_fail(spark):
    texts = spark.createDataFrame([(LONG,), ("é" * 20000,), ("",)], "t string")
    assert texts.filter(F.array_join(exact_dedup.chunks(F.col("t")), "") != F.col("t")).isEmpty()
    with pytest.raises(ValueError):
        exact_dedup.verify_identifiers(spark.createDataFrame([(b"1", "a"), (b"1", "b")], "digest binary, chunk string"))


@pytest.mark.parametrize("piece_chars", [7, 100, 1_000_000])
def test_joined_pieces_equal_the_whole_encoding(docs, piece_chars):
    whole = Tokenizer.from_file(BPE_FILE)
    found = bpe.encode_documents(docs, BPE_FILE, piece_chars=piece_chars, and_decoded=True).collect()
    assert len(found) == len(TEXTS) + 1
    for r in found:
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
        assert r.decoded == text


def test_token_counts(docs):
    whole = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    for r in token_counts.count_documents(docs, PIECE_FILE, limit=100).collect():
        text = TEXTS[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(whole.encode(text)))
        assert r.over_limit == (r.n_tokens > 100)


def test_near_duplicates(docs):
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs, words=2).collect()}
    assert [found[i].component_id for i in (0, 1, 2, 13, 14, 15)] == [0, 0, 0, 13, 13, 13]
    assert all(found[i].component_id == i and found[i].kept and found[i].n_shingles == 0 for i in (3, 4, 5))
    assert found[6].n_shingles == 1
    stay = near_dedup.drop_near_duplicates(docs)
    assert stay.columns == docs.columns and {0, 3, 4, 5, 13} <= {r.doc_id for r in stay.collect()}


def test_near_copies_that_only_a_third_text_connects(spark):
    """Made-up copies of one text with growing changes: links equal those of all pairs."""
    rng, base = np.random.default_rng(3), [f"w{i}" for i in range(120)]
    texts = []
    for i in range(80):
        words = list(base)
        for k in rng.permutation(120)[:i // 5]:
            words[k] = f"new{i}x{k}"
        texts.append(" ".join(words))
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if x == old else x for x in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, words=2).collect()} == dict(enumerate(root))


def test_near_copies_go_by_row_where_ids_are_null_or_repeat(spark):
    """Made-up texts; of the rows without an id, and of those with id 2, one each is a near copy of document 1."""
    text = lambda name, *end: " ".join([f"{name}{i}" for i in range(60)] + list(end))
    rows = [(1, text("a")), (None, text("a", "end")), (None, text("b")), (2, text("a", "stop")), (2, text("c")),
            (3, text("d")), (3, text("d", "end")), (None, None), (None, text("e")), (None, text("e", "end"))]
    stay = [tuple(r) for r in near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
            .collect()]
    assert {rows[i] for i in (0, 2, 4, 7)} < set(stay) and len(stay) == 6
    assert len({rows[5], rows[6]} & set(stay)) == len({rows[8], rows[9]} & set(stay)) == 1


def test_mix_takes_rows_without_an_id_one_by_one(spark):
    """Made-up texts; a source whose documents have no ids meets its target as others do."""
    rows = [(None if i % 2 else i, f"w{i} " * (5 + i % 7), "ab"[i % 2], i) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n int")
    target = {r.source_size: r.target for r in mixing.mix(docs).collect()}
    taken = mixing.mixed_documents(docs)
    assert taken.columns == docs.columns
    found = taken.collect()
    for source in "ab":
        size = sum(len(r[1].split()) for r in rows if r[2] == source)
        assert abs(sum(len(r.text.split()) for r in found if r.source == source) - target[size]) <= 12
    assert sorted(r.n for r in found) == sorted(r.n for r in mixing.mixed_documents(docs.repartition(3)).collect())


def test_mix_meets_its_targets(docs):
    found = mixing.mix(docs).collect()
    assert len(found) == len(TEXTS) + 1 and all(0 <= r.taken <= 2 * r.size for r in found)
    for size in {r.source_size for r in found}:
        own = [r for r in found if r.source_size == size]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert sorted(found) == sorted(mixing.mix(docs.repartition(3)).collect())


def test_language_model_scores_without_words_are_null(docs):
    found = {r.doc_id: r for r in lm_scores.score_documents(docs).collect()}
    assert all(found[i].n_words == 0 and found[i].log_score is None for i in (3, 4, 5))
    assert found[14].log_score > found[9].log_score  # a near copy is likelier than a text that stands alone


@pytest.mark.parametrize("rows", [30, 5_000_000])
def test_language_model_with_a_line_of_one_repeated_word(spark, monkeypatch, rows):
    """Made-up texts: scores equal plain counts, and no partition gets the occurrences of the frequent bigram."""
    monkeypatch.setattr(lm_scores, "HOT_ROWS", rows)
    monkeypatch.setattr(lm_scores, "HOT_SHARE", 0.01 if rows == 30 else lm_scores.HOT_SHARE)
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{x}" for x in rng.zipf(1.5, 200) % 500) + " again" * (100 if i % 2 else 0) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    words = [t.split() for t in texts]
    own = [Counter(zip(["", *w], w)) for w in words]
    seen, count = sum(own, Counter()), Counter(x for w in words for x in w) + Counter({"": len(texts)})
    total = sum(map(len, words))
    for r in lm_scores.score_documents(docs).collect():
        logs = [np.log(seen[a, b] / count[a] if seen[a, b] > own[r.doc_id][a, b] else 0.4 * count[b] / total)
                for a, b in zip(["", *words[r.doc_id]], words[r.doc_id])]
        assert r.n_words == len(logs) and abs(r.log_score - np.mean(logs)) < 1e-9
    pairs = lm_scores.frequent_bigrams(docs, lm_scores.word_counts(docs), total)
    assert seen["again", "again"] in pairs.counts
    packed = lm_scores._packed(texts, 1, lm_scores.HotWords([], []), pairs)
    assert sum(len(first) // 6 for _, _, _, first, _ in packed) <= total - seen["again", "again"]


def test_languages():
    english, german = "the cat sat on the mat and the dog ran ", "die katze und der hund sind nicht im haus "
    model = language_id.CrossParser({"en": [english * 5], "de": [german * 5]})
    assert model.predict(["The dog and the cat", "Der Hund ist im Haus", "12 !", ""])[0] == ["en", "de", "und", "und"]
    assert language_id.CrossParser({}).predict(["a"])[0] == ["und"]


def test_toxicity_finds_one_bad_window_in_a_long_text():
    """Invented words; "grumwort" and its forms are toxic."""
    rng = np.random.default_rng(0)
    plain = lambda n: [f"w{x}" for x in rng.integers(0, 300, n)]
    texts, labels = [], []
    for i in range(300):
        words = plain(60)
        if i % 3 == 0:
            words[int(rng.integers(60))] = f"grumwort{'abcdefgh'[i % 8]}"
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    model = toxicity.ToxicityModel(texts, labels)
    new = [" ".join(plain(500) + ["grumwortz"] + plain(500)), " ".join(plain(1000)), ""]
    assert (model.scores(new) >= 0.5).tolist() == [True, False, False]
    assert toxicity.ToxicityModel([], []).scores(["a", ""]).tolist() == [0.0, 0.0]


def test_toxicity_is_learnt_from_long_documents(spark):
    """Invented words; every toxic document is long."""
    rng = np.random.default_rng(1)
    plain = lambda n: [f"w{x}" for x in rng.integers(0, 300, n)]
    rows = [(i, " ".join(plain(4000) + ["grumwort"] * 3 if i % 3 == 0 else plain(60)), int(i % 3 == 0))
            for i in range(150)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = labelled.drop("toxic"), labelled.drop("text")
    model = toxicity.train_on(docs, labels)
    assert (model.scores([" ".join(plain(50) + ["grumwort"] * 3), " ".join(plain(50))]) >= 0.5).tolist() == [True, False]
    with pytest.raises(ValueError):
        toxicity.train_on(docs.filter("doc_id % 3 > 0"), labels)


def test_labels_are_sampled_without_sorting_a_whole_class(spark):
    labels = spark.range(30_000).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    found = toxicity.sampled_labels(labels)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("TakeOrderedAndProject") == 2 and "Window" not in plan
    assert {r.toxic: r["count"] for r in found.groupBy("toxic").count().collect()} == {0: 4000, 1: 4000}


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (exact_dedup.copies(none), near_dedup.near_duplicates(none), mixing.mix(none),
                   lm_scores.score_documents(none), bpe.encode_documents(none, BPE_FILE),
                   token_counts.count_documents(none, PIECE_FILE)):
        assert result.count() == 0


def test_labels_of_texts_without_words_teach_nothing():
    assert toxicity.ToxicityModel(["", " \n", "..."], [0, 1, 1]).scores(["some words", ""]).tolist() == [0.0, 0.0]


def test_token_counts_of_texts_with_control_characters(spark):
    """Made-up texts; a NUL must change neither its own count nor that of its neighbours."""
    texts = ["the\0house of cards\0 x", "the\0aaaaaaaaaaaaqqqqzzzz", "the", "the end", "\0", " ", "a" * 50 + " b\x01c\n\t d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    whole = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    found = {r.doc_id: r.n_tokens for r in token_counts.count_documents(docs, PIECE_FILE).collect()}
    assert found == {i: len(whole.encode(t)) for i, t in enumerate(texts)}


def test_copies_go_by_row_where_ids_are_null_or_repeat(spark):
    """Made-up texts: one of three copies stays, the longest, whatever other texts share their ids."""
    rows = [(5, "same text"), (None, "same  text"), (7, "same text"), (None, "another"), (7, "a third"), (9, "b c"), (9, "b  c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    stay = sorted(r.text for r in exact_dedup.drop_copies(docs).collect())
    assert stay == ["a third", "another", "b  c", "same  text"]


def test_toxicity_reads_text_without_spaces():
    """Invented sentences without spaces; those that hold one sequence of three characters are toxic."""
    rng = np.random.default_rng(4)
    letters = [chr(0x4E00 + i) for i in range(300)]
    plain = lambda n: "".join(rng.choice(letters, n))
    make = lambda toxic: plain(int(rng.integers(20, 60))) + "龍龜龠" * toxic + plain(int(rng.integers(20, 60)))
    model = toxicity.ToxicityModel([make(i % 3 == 0) for i in range(600)], [int(i % 3 == 0) for i in range(600)])
    found = model.scores([make(i % 2) for i in range(200)]) >= 0.5
    assert found[1::2].mean() > 0.95 and found[::2].mean() < 0.05


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(7)
    net = toxicity.AttentiveGru()
    net.weights = {k: v.astype(float) for k, v in net.weights.items()}
    x, toxic = rng.standard_normal((6, 4, toxicity.INPUTS)), np.array([0, 1, 1, 0])
    mask = np.arange(6)[:, None] < np.array([6, 3, 1, 5])

    def loss():
        z = net.logits(net.project(x), mask)
        return np.mean(np.log1p(np.exp(-np.where(toxic == 1, z, -z))))

    for name, grad in net.gradients(x, mask, toxic).items():
        weight = net.weights[name].reshape(-1)
        for i in rng.integers(len(weight), size=4):
            old, diff = weight[i], []
            for step in (1e-3, -1e-3):
                weight[i] = old + step
                diff.append(loss())
            weight[i] = old
            assert abs((diff[0] - diff[1]) / 2e-3 - np.asarray(grad).reshape(-1)[i]) < 1e-4
