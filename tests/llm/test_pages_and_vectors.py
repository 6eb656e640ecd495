"""WARC archives and vector groups on small tables made up here."""

import hashlib
import io

import numpy as np
import pytest

from runlens.llm import vector_dedup, warc

PAGES = [(3, "http://a/ü\r\nx", "<p>" + "long page " * 50), (1, "u", "<p>" + "long page " * 50), (2, None, "short"),
         (4, "u", "short"), (5, "u", None), (1, "u", "<p>" + "long page " * 50), (None, "u", "<p>" + "long page " * 50)]


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    found = warc.read_archives(warc.write_archives(pages)).collect()
    assert len(found) == len(PAGES)
    text = {p[0]: (p[2] or "").encode() for p in PAGES}
    for r in found:
        assert (r.payload_bytes, r.payload_digest) == (len(text[r.page_id]), hashlib.sha256(text[r.page_id]).hexdigest())
        assert (r.record_type == "response") == (r.payload is not None) == (r.refers_to is None)
        assert r.payload is None or bytes(r.payload) == text[r.page_id]
    key = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted([(r.page_id, r.record_type) for r in found], key=key) == [
        (1, "response"), (1, "revisit"), (2, "response"), (3, "revisit"), (4, "response"), (5, "response"),
        (None, "revisit")]
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_every_payload_of_a_repeated_page_id_is_in_an_archive(spark):
    """Made-up pages: both payloads of page 1 have a copy under another id."""
    one, two = "<p>" + "first text " * 50, "<p>" + "second text " * 50
    pages = spark.createDataFrame([(1, "u", one), (1, "u", two), (2, "u", one), (3, "u", two)],
                                  "page_id long, url string, html string").coalesce(1)
    found = warc.read_archives(warc.write_archives(pages)).collect()
    assert sorted(bytes(r.payload).decode() for r in found if r.record_type == "response") == [one, two]
    assert sorted(r.page_id for r in found if r.record_type == "revisit") == [2, 3]


def test_damaged_archives_fail():
    whole = warc.record(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None)
    assert next(warc.read_records(io.BytesIO(whole)))[-1] == b"payload"
    wrong = warc.record(1, "u", b"payload", hashlib.sha256(b"other").hexdigest(), None)
    for data in (wrong, whole[:-20]):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(data)))


def test_vector_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((12, 16))
    rows = [(i, (base[i % 12] + 0.12 * rng.standard_normal(16)).tolist(), i % 2) for i in range(200)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, rows[0][1], None),
           (204, rows[0][1], 0), (205, [], 0), (206, [1.0, 2.0], 0), (207, [None] * 16, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    x = vector_dedup.unit_rows([r[1] for r in rows] + [rows[0][1]])
    label = np.array([r[2] for r in rows] + [0])
    near = (x @ x.T >= 0.93) & (label[:, None] == label)
    links = dict(zip([*range(200), 204], near.sum(axis=1) - 1))
    found = {r.vec_id: r for r in vector_dedup.near_vectors(table).collect()}
    assert len(found) == 208
    assert sum(found[i].n_links for i in links) >= 0.98 * sum(links.values())
    assert found[204].component_id == found[0].component_id
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in (200, 201, 202, 203, 205, 206, 207))
    assert vector_dedup.near_vectors(table.limit(0)).count() == 0


def test_work_per_vector_stays_level_as_a_label_grows():
    """Made-up clustered vectors: four times as many meet about as many others each, and neighbours are still found."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((400, 32))
    met = []
    for rows in (20_000, 80_000):
        x = vector_dedup.unit_rows(centres[rng.integers(0, 400, rows)] + 0.8 * rng.standard_normal((rows, 32)))
        index = vector_dedup.MultiIndex(x[:5_000], 0.93, vector_dedup.codewords(rows))
        noise = rng.standard_normal((1_000, 32))
        noise -= (noise * x[-1_000:]).sum(axis=1, keepdims=True) * x[-1_000:]
        near = 0.93 * x[-1_000:] + (1 - 0.93 ** 2) ** 0.5 * noise / np.linalg.norm(noise, axis=1, keepdims=True)
        there, back = index.traverse(x[-1_000:]), index.traverse(near)
        found = (there == index.cells(near)[:, None]).any(axis=1) | (back == index.cells(x[-1_000:])[:, None]).any(axis=1)
        assert found.mean() > 0.98
        met.append(np.bincount(index.cells(x), minlength=there.max() + 1)[there].sum(axis=1).mean())
    assert met[1] < 2 * met[0]


def test_codebooks_are_bounded():
    assert [vector_dedup.codewords(n) for n in (0, 5_000, 80_000, 10 ** 12)] == [16, 16, 64, 1_000]
