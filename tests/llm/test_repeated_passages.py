"""Removal of repeated passages, against a plain look-up of every window."""

import random

import pytest

from tidewater.llm import repeated_passages


def plain(rows, width):
    first = {}
    for i, text in rows:
        words = (text or "").split()
        for k in range(len(words) - width + 1):
            key = tuple(words[k : k + width])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, text in rows:
        words = (text or "").split()
        gone = {j for k in range(len(words) - width + 1) if first[tuple(words[k : k + width])] < i for j in range(k, k + width)}
        out.append((i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return sorted(out)


@pytest.mark.parametrize("task_words", [1_000_000, 3_000, 1])
def test_equals_the_plain_look_up(spark, task_words):
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(3000)}"
    shared = [[word() for _ in range(rng.choice([49, 50, 51, 130]))] for _ in range(6)]
    rows = []
    for i in range(70):
        words = [word() for _ in range(rng.choice([0, 10, 60, 200]))]
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(shared)
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    rows += [(100, rows[3][1]), (101, "same " * 300), (102, "same " * 60), (103, None), (104, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = repeated_passages.without_repeated_passages(docs, task_words=task_words).collect()
    assert sorted(tuple(r) for r in found) == plain(rows, 50)


def test_odd_documents(spark, corpus):
    found = {r.doc_id: r for r in repeated_passages.without_repeated_passages(corpus.union(corpus.where("doc_id = 1"))).collect()}
    assert found[1].n_removed == 0 and found[None].n_removed == found[None].n_words == 120 and found[None].text == ""
    assert found[2].n_removed == 0 and 100 < found[3].n_removed < 120  # case matters
    assert (found[4].n_words, found[4].text, found[11].text) == (0, "", "")
    assert repeated_passages.without_repeated_passages(corpus.limit(0)).count() == 0
