"""Near-duplicate texts and vectors, against plain comparisons of all pairs."""

import random

import numpy as np
import pytest

from tidewater.llm import embedding_dedup, ngram_join
from tidewater.llm.components import connected_components
from tidewater.llm.storage import Workspace


def plain_components(nodes, linked):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "test")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 140), 100)}


def test_similar_documents_equal_the_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([4, 30, 120]))]
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(rows).collect()}
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in (t.split() for t in texts)]
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    low = plain_components(range(len(sets)), linked)
    assert found == {i: (len(s), low[i]) for i, s in enumerate(sets)}


def test_odd_documents(corpus):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(corpus).collect()}
    assert (found[2][1], found[3][1], found[7][1]) == (1, 1, 6)
    assert found[4] == (0, 4) and found[5] == (0, 5) and found[11] == (0, 11)
    kept = ngram_join.drop_near_duplicates(corpus.union(corpus.where("doc_id = 9")))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 8, 9, 11] and kept.columns == corpus.columns


def test_no_documents(corpus):
    assert ngram_join.similar_documents(corpus.limit(0)).count() == 0


def test_spread_bounds_the_overlap():
    rng = np.random.default_rng(2)
    for n, m, both in ((50, 70, 20), (1000, 900, 800), (5000, 300, 10)):
        s = rng.integers(0, 2**63, n + m - both).astype(np.uint64)
        assert both <= ngram_join.most_common(ngram_join.spread(s[:n]), ngram_join.spread(s[n - both :])) <= min(n, m)


def test_similar_vectors_equal_the_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    x = np.repeat(rng.normal(size=(60, 32)), 5, axis=0) + 0.2 * rng.normal(size=(300, 32))
    odd = [(300, None), (301, [0.0] * 32), (302, [float("nan")] * 32), (303, [1.0, None] * 16), (304, [])]
    rows = spark.createDataFrame([*enumerate(x.tolist()), *odd], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embedding_dedup.similar_vectors(rows).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = np.triu(unit @ unit.T >= 0.9, 1)
    assert sum(found[i].n_links for i in range(300)) / 2 >= 0.98 * near.sum() > 100
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


def test_pairs_just_above_the_threshold_are_found(spark):
    rng = np.random.default_rng(8)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    x, other = unit(rng.normal(size=(3000, 64))), rng.normal(size=(3000, 64))
    cosine = rng.uniform(0.901, 0.93, size=(3000, 1))
    near = cosine * x + np.sqrt(1 - cosine**2) * unit(other - (other * x).sum(axis=1, keepdims=True) * x)
    rows = spark.createDataFrame(list(enumerate(np.concatenate([x, near]).tolist())), "id long, x array<double>")
    work = Workspace(spark, "test")
    found = [(r.a, r.b) for r in embedding_dedup.linked_vectors(work.stage(rows, "rows"), work).collect()]
    assert len(found) == len(set(found)) >= 0.98 * 3000
    assert all(b == a + 3000 for a, b in found)


def test_equal_vectors_count_every_member(spark):
    x, near, far = [1.0, 2.0, 0.5], [1.0, 2.01, 0.5], [-3.0, 1.0, 0.0]
    rows = spark.createDataFrame([(5, x), (3, x), (9, x), (4, near), (7, near), (1, far), (1, far)], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.similar_vectors(rows).collect()}
    assert found == {3: (4, 3, True), 5: (4, 3, False), 9: (4, 3, False), 4: (4, 3, False), 7: (4, 3, False), 1: (0, 1, True)}


@pytest.mark.parametrize("n", [0, 1])
def test_few_vectors(spark, n):
    rows = spark.createDataFrame([(1, [1.0, 2.0])][:n], "vec_id long, embedding array<double>")
    assert embedding_dedup.similar_vectors(rows).count() == n
