"""Vector search, whitening and hard negatives against plain computation on small tables made up here."""

import numpy as np
import pandas as pd

from runlens.llm import eigen, exact_search, hard_negatives, vector_blocks, whitening

ODD = [(7, None, 1), (8, [float("nan")] * 6, 1), (9, [None] * 6, 1), (10, [float("inf")] * 6, 0), (11, [], 1),
       (12, [1.0, 2.0], 0), (None, [0.5] * 6, 1), (4, [0.25] * 6, None)]
SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def vectors(spark, count=160, seed=0):
    """Random vectors with ties, repeated ids and the odd ones above; ``score`` clashes with a result column."""
    rng = np.random.default_rng(seed)
    rows = [(int(i % 140), [float(x) for x in rng.integers(-3, 4, 6) / 4], int(rng.integers(3))) for i in range(count)]
    return spark.createDataFrame([(*r, "x") for r in rows + ODD], SCHEMA), rows + ODD


def points(rows, scale=256):
    """The rows that can be compared, as (id, integers, label)."""
    ok = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v)
    return [(i, np.floor(np.array(v, float) * scale).astype(int), label) for i, v, label in rows if ok(v)]


def by_rank(found, others):
    """Scores and ids of (row, id, score), best first, null ids last."""
    return sorted(((-s, i is None, i or 0) for _, i, s in others))[:found]


def test_exact_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_VALUES", 300)
    table, rows = vectors(spark)
    own = points(rows)
    found = exact_search.best_matches(table, (table.vec_id % 10 == 0), k=5).toPandas()
    expected = []
    for a, (i, x, _) in enumerate(own):
        if i is not None and i % 10 == 0:
            best = by_rank(5, [(b, j, int(x @ y)) for b, (j, y, _) in enumerate(own) if a != b and len(x) == len(y)])
            expected += [(i, rank, None if no_id else j, -s) for rank, (s, no_id, j) in enumerate(best, 1)]
    got = [(int(r.query_id), int(r["rank"]), None if pd.isna(r.vec_id) else int(r.vec_id), int(r.score))
           for _, r in found.iterrows()]
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(got, key=key) == sorted(expected, key=key)
    assert exact_search.best_matches(table.limit(0), table.vec_id % 10 == 0).count() == 0


def test_bounds_hold():
    rng = np.random.default_rng(1)
    x, q = rng.integers(-999, 999, (500, 7)), rng.integers(-999, 999, (9, 7))
    low, high = exact_search.bounds(q, *exact_search.approximate(x, cells=16))
    assert ((low <= q @ x.T) & (q @ x.T <= high)).all()
    assert (high - low).mean() < 0.5 * np.ptp(q @ x.T)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_VALUES", 300)
    table, rows = vectors(spark, seed=3)
    own = [r for r in points(rows) if r[2] is not None]
    expected = []
    for a, (i, x, label) in enumerate(own):
        if i is None or i % 20:
            continue
        met = [(b, j, int(x @ y), other) for b, (j, y, other) in enumerate(own) if a != b and len(x) == len(y)]
        for p, no_id, j in by_rank(5, [m[:3] for m in met if m[3] == label]):
            wanted = [m[:3] for m in met if m[3] != label and 80 * -p <= 100 * m[2] <= 100 * -p]
            expected += [(i, None if no_id else j, rank, None if none else n, -p, -s)
                         for rank, (s, none, n) in enumerate(by_rank(5, wanted), 1)]
    found = [tuple(r) for r in hard_negatives.hard_negatives(table, table.vec_id % 20 == 0).collect()]
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(found, key=key) == sorted(expected, key=key) and len(expected) > 50
    assert hard_negatives.hard_negatives(table.limit(0), table.vec_id % 20 == 0).count() == 0


def test_code_intervals_hold():
    rng = np.random.default_rng(2)
    x = np.vstack([rng.integers(-90, 90, (400, 24)), np.zeros((1, 24), int)])
    anchors = x[:5] + rng.integers(-9, 9, (5, 24))
    estimate, off = hard_negatives.intervals(anchors, hard_negatives.encode(x))
    assert (np.abs(estimate - anchors @ x.T) <= off).all()
    assert off[:, :400].mean() < 0.4 * np.linalg.norm(anchors, axis=1).mean() * np.linalg.norm(x[:400], axis=1).mean()


def test_leading_pairs_equal_the_library():
    rng = np.random.default_rng(5)
    q = np.linalg.qr(rng.standard_normal((20, 20)))[0]
    for values in (np.arange(20.0), [*np.zeros(12), 1, 1, 1, 2, 2, 3, 3, 3 + 1e-12], np.full(20, 4.0), np.zeros(20)):
        a = q * np.array(values) @ q.T
        found, axes = eigen.leading_pairs((a + a.T) / 2, 8)
        assert np.allclose(found, sorted(values)[::-1][:8], atol=1e-12)
        assert np.allclose(axes.T @ axes, np.eye(8), atol=1e-12)
        assert np.allclose(a @ axes, axes * found, atol=1e-11)
    assert np.allclose(eigen.leading_pairs(np.diag([1.0, 3.0]), 2)[0], [3, 1])
    assert np.allclose(eigen.leading_pairs(np.array([[5.0]]), 1)[0], [5])


def test_whitening_equals_a_plain_decomposition(spark):
    """Made-up points far from zero, among them one row twice and rows that can't be used."""
    rng = np.random.default_rng(6)
    x = (rng.standard_normal((300, 12)) * np.arange(1, 13) * 40).astype(int) + 100_000
    rows = [(i % 290, v.tolist(), 0.0) for i, v in enumerate(x)] + [(900, None, 0.0), (901, [1, None], 0.0), (902, [], 0.0)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened double").repartition(5)
    found = whitening.whiten(table).toPandas()
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 300 * 8 and set(found["n"]) == {300} and found["identity_error"].max() < 1e-9
    for k in range(1, 9):
        own = found[found["component"] == k]
        assert np.allclose(own["explained"], values[-k] / values.sum())
        plain = (x - x.mean(axis=0)) @ axes[:, -k] / values[-k] ** 0.5
        assert np.allclose(np.sort(np.abs(own["whitened"])), np.sort(np.abs(plain)))
    deviation = sorted(sum(int(d) ** 2 for d in 300 * v - x.sum(axis=0)) for v in x)
    assert sorted(int(d) for d in found[found["component"] == 1]["deviation"]) == deviation
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.filter("vec_id = 100")).count() == 0


def test_many_equal_vectors_leave_few_candidates(spark):
    """Made-up vectors, nearly all equal: the best are the smallest ids."""
    table = spark.createDataFrame([(i, [1.0, 0.5] if i % 10 else [0.5, 1.0], 0) for i in range(600)],
                                  "vec_id long, embedding array<double>, label int")
    found = exact_search.best_matches(table, table.vec_id == 11, k=3).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3]
    rows = vector_blocks.integer_rows(table, 256, "vec_id", "embedding")
    assert vector_blocks.first_of_equals(rows, 4).count() == 8
