"""Quality rules, quality classifier and personal data."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm import personal_data, quality_classifier, quality_rules
from tidewater.session import text_batches


def test_rule_counts_of_odd_texts(corpus):
    rows = {r.doc_id: r.found for r in quality_rules.measure(corpus, into="found").collect()}
    assert (rows[4].n_words, rows[5].n_words, rows[11].n_words, rows[4].base_failed) == (0, 0, 0, True)
    assert (rows[8].n_words, rows[8].n_symbols, rows[8].n_repeat_words, rows[8].base_failed) == (80, 240, 80, True)
    assert (rows[9].n_words, rows[9].n_repeat_words) == (40_000, 0)


def test_repeated_lines_and_runs(spark):
    eight = "a b c d e f g h"
    df = spark.createDataFrame([(f"{eight} x {eight}\nline\n \nline\nline",)], "text string")
    found = quality_rules.measure(df).first().rules
    assert (found.n_dup_lines, found.n_repeat_words) == (2, 16)


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 40), (25, 2000)]
    df = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.02).alias("p"))
    for r in df.collect():
        plain = sum(math.comb(r.n, i) * 0.02**i * 0.98 ** (r.n - i) for i in range(r.k + 1))
        assert math.exp(r.p) == pytest.approx(plain, rel=1e-9)


def test_cutoffs_need_enough_labels_and_spare_good_documents(spark):
    good, junk = "plain words of a text that says a thing or two on many lines and pages for all who read it", "### ***"
    texts = [(i, f"{good} number{i} and more {i + 1}") for i in range(400)]
    texts += [(i, f"{good} {' '.join([f'{junk}{i}{k}' for k in range(15)])}") for i in range(400, 440)]
    docs = spark.createDataFrame([(i, t, "en" if i != 0 else "xx") for i, t in texts], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 400)) for i, _ in texts] + [(7, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.keep_good_documents(docs, labels).collect()}
    assert kept == set(range(400))
    # Ten labels certify nothing: only the fixed rules act.
    assert quality_rules.keep_good_documents(docs, labels.where("doc_id < 10")).count() == 440


def test_ranking_separates_held_out_documents():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2000, 8))
    good = x[:, 0] - x[:, 3] + 0.1 * rng.normal(size=2000) > -1.5
    ranking = quality_classifier.fit_ranking(x[:1500], good[:1500])
    assert ((ranking.probability(x[1500:]) >= quality_classifier.THRESHOLD) == good[1500:]).mean() > 0.95
    alone = quality_classifier.fit_ranking(x, np.ones(2000, bool))
    assert (alone.probability(x) >= quality_classifier.THRESHOLD).all()


def test_classifier_scores_every_row(corpus, spark):
    labels = spark.createDataFrame([(i, int(i != 8)) for i in range(1, 12)], "doc_id long, quality int")
    ranking = quality_classifier.train(corpus, labels)
    rows = corpus.select("doc_id", quality_classifier.score(F.col("text"), ranking).alias("s")).collect()
    assert len(rows) == corpus.count() and all(0 <= r.s <= 1 for r in rows)


def test_every_labelled_document_counts(spark):
    # Made-up texts: among 30,000 labelled documents only 40 tell that shouting is junk.
    n = 30_000
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.expr("if(id % 750 = 1, 'BUY THIS NOW ', 'we read the book ') || id").alias("text"))
    labels = docs.select("doc_id", F.expr("int(doc_id % 750 != 1)").alias("quality"))
    ranking = quality_classifier.train(docs, labels)
    rows = docs.select("doc_id", "text", quality_classifier.score(F.col("text"), ranking).alias("s")).toPandas()
    assert ((rows.s >= quality_classifier.THRESHOLD) == (rows.doc_id % 750 != 1)).all()
    known = docs.where(~quality_classifier.held_out(F.col("doc_id"))).toPandas()
    whole = quality_classifier.fit_ranking(quality_classifier.features(pa.array(known.text)), (known.doc_id % 750 != 1).to_numpy())
    assert np.allclose(ranking.weights, whole.weights, rtol=1e-3) and ranking.cut == pytest.approx(whole.cut, rel=1e-3)


def test_sums_by_score_range_equal_all_pairs():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 8))
    good = x[:, 0] - x[:, 3] + rng.normal(size=400) > -1
    weights = quality_classifier.fit_ranking(x, good).weights
    d = (x[good][:, None] - x[~good][None]).reshape(-1, 8)
    slope = d.T @ (1 / (1 + np.exp(d @ weights))) / len(d) - 1e-3 * weights * x.std(axis=0) ** 2
    assert np.abs(slope).max() < 1e-4


def test_middle_of_ordered_values(spark):
    values = [3.0, -1.0, 3.0, 3.0, 1e9, 0.5, 0.5000001]
    df = spark.createDataFrame([(v,) for v in values], "value double")
    for k in range(1, len(values)):
        assert quality_classifier.middle(df, k) == np.mean(sorted(values)[k - 1 : k + 1])


# Made-up personal data; the card number is a public test number.
TEXT = "mail jo.doe@mail.example.com or +1 (555) 010-2345, host 10.0.0.256 or 10.0.0.7, card 4111 1111 1111 1111, not 4111111111111112."


def test_fixed_patterns():
    found = [(personal_data.KINDS[k], TEXT[a:b]) for a, k, b in personal_data.fixed_spans(TEXT)]
    assert found == [("email", "jo.doe@mail.example.com"), ("phone", "+1 (555) 010-2345"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111")]
    assert personal_data.fixed_spans("1" * 200_000 + "a" * 200_000) == []


def test_numbers_that_run_together_are_told_apart(spark):
    joined = "call +1 (555) 010-2345 4111111111111111 now"
    docs = spark.createDataFrame([(TEXT,)] * 20 + [(joined,), (None,), ("",)], "text string")
    model = personal_data.train_spans(docs)
    assert [joined[a:b] for a, _, b, fixed in personal_data.found_spans(joined, model) if not fixed] == ["+1 (555) 010-2345", "4111111111111111"]
    clean = {r.t for r in docs.select(personal_data.redacted(F.col("text"), model).alias("t")).collect()}
    assert "call [PHONE] [CARD] now" in clean and None in clean and "" in clean


def test_proposed_spans_equal_a_comparison_with_all():
    import random

    # Made-up texts with addresses and numbers close together.
    rng = random.Random(2)
    parts = ["a (at) b.org", "x@y.com", "+49 30 1234567", "(030) 123 4567", "4111-1111-1111-1111", "10.0.0.1", "me [at] z dot net", "word", "12", "5500 0000 0000 0004"]
    for _ in range(200):
        text = rng.choice([" ", "", ", "]).join(rng.choice(parts) for _ in range(12))
        fixed = personal_data.fixed_spans(text)
        expected = []
        for kind, pattern in personal_data.LOOSE.items():
            for m in pattern.finditer(text):
                if kind == "card" and not personal_data.luhn("".join(c for c in m[0] if c not in " -")):
                    continue
                if all(m.end() <= a or b <= m.start() for a, _, b in fixed + expected):
                    expected.append((m.start(), personal_data.KINDS.index(kind), m.end()))
        found = personal_data.proposed_spans(text, fixed)
        assert set(found) <= set(expected) and all(personal_data.KINDS[k] == "email" for _, k, _ in set(expected) - set(found))


def test_training_measures_few_texts_at_a_time(spark, monkeypatch):
    measure = quality_classifier._feature_lists

    def counted(texts):
        if len(texts) > 2000:
            raise ValueError(f"{len(texts)} texts at once")
        return measure(texts)

    monkeypatch.setattr(quality_classifier, "_feature_lists", counted)
    # Made-up texts: every other one is junk.
    docs = spark.range(0, 5000, 1, 1).selectExpr("id as doc_id", "if(id % 2 = 0, '## $$ || ##', 'a plain text of words') as text")
    labels = spark.range(5000).selectExpr("id as doc_id", "cast(id % 2 as int) as quality")
    assert np.any(quality_classifier.train(docs, labels).weights != 0)


def test_training_scores_each_document_once(spark, monkeypatch):
    middle, stored = quality_classifier.middle, []
    monkeypatch.setattr(quality_classifier, "middle", lambda values, k: stored.append(values.is_cached) or middle(values, k))
    # Made-up texts: every other one is junk.
    docs = spark.range(200).selectExpr("id as doc_id", "if(id % 2 = 0, '## $$ || ##', 'a plain text of words') as text")
    quality_classifier.train(docs, spark.range(200).selectExpr("id as doc_id", "cast(id % 2 as int) as quality"))
    assert stored == [True]


def test_long_texts_are_sent_in_small_batches(spark):
    docs = spark.range(0, 400, 1, 1).selectExpr("repeat('word ', 10000) as text")
    with text_batches(spark):
        sizes = docs.mapInArrow(lambda batches: (pa.record_batch({"size": pa.array([b.nbytes])}) for b in batches), "size long").collect()
    assert sum(s.size for s in sizes) >= 20_000_000 and max(s.size for s in sizes) < 5_000_000
