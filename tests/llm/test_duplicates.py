"""Near-duplicate operators against brute force over small made-up rows."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from supply_metrics.llm.blocks import spanning_links
from supply_metrics.llm.components import connected_components
from supply_metrics.llm.simhash import keep_one_of_each, near_duplicates
from supply_metrics.llm.vector_duplicates import TABLES, lattice_cells, near_duplicate_vectors, points_for


def components(n, linked):
    root = list(range(n))
    for _ in range(n):
        for i in range(n):
            for j in range(n):
                if linked(i, j):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_components_of_chains_and_circles(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 52), (52, 51), (51, 50), (60, 60), (None, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 1 for i in range(1, 41)} | {50: 50, 51: 50, 52: 50}


def test_spanning_links_connect_like_all_links():
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 30, 60)
    a, b = spanning_links(60, lambda i, left: np.abs(x[left] - x[i]) < 0.5)
    pairs = set(zip(a.tolist(), b.tolist()))
    assert len(pairs) < 60
    assert components(60, lambda i, j: (i, j) in pairs) == components(60, lambda i, j: abs(x[i] - x[j]) < 0.5)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] if len(words) > 3 else [b" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("piece_rows", [2048, 4])
def test_simhash_equals_brute_force(spark, piece_rows):
    random.seed(5)
    words = ["alpha", "Beta", "gamma", "déjà", "ÉTÉ", "x", "y z"]
    texts = [None, "", " \n\t", "one", "One  two", "A b C", "a b c"]
    for _ in range(12):
        base = random.choices(words, k=120)
        for _ in range(5):
            copy = list(base)
            copy[random.randrange(120)] = "changed"
            texts.append(" ".join(copy))
    texts.append("long " * 70_000 + "end")
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = near_duplicates(docs, piece_rows=piece_rows).orderBy("doc_id").collect()
    want = [fingerprint(t) for t in texts]
    assert [r.fingerprint for r in got] == [f"{f:016x}" for f in want]
    assert [r.component_id for r in got] == components(len(want), lambda i, j: (want[i] ^ want[j]).bit_count() <= 3)


def test_simhash_of_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(none).collect() == keep_one_of_each(none).collect() == []


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = ("one two three four", "five six seven eight", "nine ten eleven twelve", "more words of another kind")
    rows = [(3, a), (1, a), (1, a), (1, b), (2, b), (4, c), (4, c), (5, None), (6, ""), (None, c), (None, d), (None, d), (7, "alone here now")]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], "doc_id long, text string, content string, id int")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, a), (1, b), (4, c), (5, None), (None, d), (7, "alone here now")], key=str)


@pytest.mark.parametrize("piece_rows", [1024, 5])
def test_vectors_equal_brute_force(spark, piece_rows):
    rng = np.random.default_rng(1)
    rows = []
    for group in range(6):
        centre = rng.normal(size=16)
        for _ in range(12):
            rows.append((len(rows), (centre * rng.uniform(0.1, 5) + rng.normal(size=16) * 0.08).tolist(), group % 2))
    rows += [(100, rows[0][1], 0), (101, rows[0][1], None), (102, None, 0), (103, [0.0] * 16, 0), (104, [], 0),
             (105, [None] + [1.0] * 15, 0), (106, [float("nan")] * 16, 0), (107, [float("inf")] * 16, 0), (108, [1.0, 2.0], 0)]
    got = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), piece_rows=piece_rows).collect()}
    assert len(got) == len(rows)
    good = [r for r in rows if r[2] is not None and r[0] < 101]
    unit = np.array([np.array(r[1]) / np.linalg.norm(r[1]) for r in good])
    near = (unit @ unit.T >= 0.98) & (np.array([r[2] for r in good])[:, None] == np.array([r[2] for r in good]))
    np.fill_diagonal(near, False)
    root = components(len(good), lambda i, j: near[i, j])
    for k, r in enumerate(good):
        assert (got[r[0]].n_links, got[r[0]].component_id, got[r[0]].kept) == (near[k].sum(), good[root[k]][0], root[k] == k)
    assert near.sum() > 100
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(101, 109))


def test_an_id_under_two_labels_is_two_vectors(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (1, [0.0, 1.0], 1), (3, [0.01, 1.0], 1), (4, [1.0, 0.0], 1)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 0, 4)]


def test_close_vectors_meet_in_finer_cells():
    assert [points_for(n) for n in (10, 10**7, 10**9, 10**11)] == [2, 2, 3, 4]
    random = np.random.default_rng(5)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in random.normal(size=(2, 500, 64)))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.98 * a + np.sqrt(1 - 0.98**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    for points in (2, 3, 4):
        x, y = (lattice_cells(v, TABLES * (points - 1), points) for v in (a, b))
        assert ((x[:, :, :1] == y) | (y[:, :, :1] == x)).any(axis=(1, 2)).mean() > 0.95
