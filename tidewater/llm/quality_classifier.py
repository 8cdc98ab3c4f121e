"""Document quality learnt from preference pairs (Bradley-Terry ranking).

A good document should outrank a junk one. For pairs of labelled documents the
probability of that is the logistic function of the difference of their scores,
and a score is a weighted sum of text features. The weights maximise the
likelihood of all preferences: every labelled good document over every labelled
junk one. The pairs are never listed. Each step of the fit sums the documents by
ranges of their score, and the pairs of two ranges share one probability. The cut
between good and junk is the score quantile at the labelled share of junk; scores
are shifted so that the quantile lies at ``THRESHOLD``.

Features come from the text alone: never from labels, ids, language or source.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import table
from tidewater.llm.words import slices, split_words, windows, word_hashes
from tidewater.session import ship_package, text_batches

THRESHOLD = 0.3
# Ranges of the score per standard deviation, in which the fit sums documents.
RANGES = 64
FEATURES = ("symbols", "capitals", "digits", "bare_symbols", "stutter", "repeats", "word_length", "log_words")


def _totals(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each range between two starts; ranges may be empty."""
    sums = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return sums[starts[1:]] - sums[starts[:-1]]


def _character_kinds() -> np.ndarray:
    """For each byte: is it a capital, a digit, a symbol, a letter, the start of a character."""
    b = np.arange(256)
    capital, digit = (b >= 65) & (b <= 90), (b >= 48) & (b <= 57)
    letter = capital | ((b >= 97) & (b <= 122)) | (b >= 128)
    symbol = (b > 32) & (b < 127) & ~letter & ~digit & ~np.isin(b, [ord(c) for c in ".,;:'\"?()-"])
    return np.stack([capital, digit, symbol, letter, (b < 128) | (b >= 192)]).astype(np.float64)


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; a text without words, or null, has only zeros."""
    kinds, rows = _character_kinds(), []
    for _, part in slices(texts):
        words, starts = split_words(part, lower=False)
        index = words.indices.to_numpy()
        _, offsets, data = words.dictionary.buffers()
        n = np.diff(starts).astype(np.float64)
        if not len(index):
            rows.append(np.zeros((len(part), len(FEATURES))))
            continue
        ends = np.frombuffer(offsets, np.int32)[: len(words.dictionary) + 1].astype(np.int64)
        raw = np.frombuffer(data, np.uint8)
        capital, digit, symbol, letter, chars = (_totals(k[raw], ends)[index] for k in kinds)
        length = np.maximum(_totals(chars, starts), 1)
        some = np.maximum(n, 1)
        same = np.concatenate(([False], index[1:] == index[:-1]))
        same[starts[:-1][n > 0]] = False
        runs = windows(word_hashes(words), 8)
        repeats = [1 - len(np.unique(runs[a : b - 7])) / (b - a - 7) if b - a > 8 else 0.0 for a, b in zip(starts[:-1], starts[1:], strict=True)]
        rows.append(np.stack([
            np.minimum(_totals(symbol, starts) / some, 3), _totals(capital, starts) / length, _totals(digit, starts) / length,
            _totals((symbol > 0) & (letter == 0), starts) / some, _totals(same, starts) / some, np.array(repeats),
            np.minimum(length / some, 30) / 10 * (n > 0), np.log1p(n) / 10], axis=1))
    return np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)))


@dataclass(frozen=True)
class Ranking:
    """Weights of the features and the score at the quality threshold."""

    weights: np.ndarray
    cut: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        shifted = x @ self.weights - self.cut + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(shifted, -500, 500)))


def range_sums(x: np.ndarray, good: np.ndarray, weights: np.ndarray, width: float) -> np.ndarray:
    """Sums over the documents of each score range of ``width``, good and junk apart.

    A row has twice the range's number, plus one if good, then the number of
    documents, the sum of each feature and that of each product of two features.
    """
    ranges, at = np.unique(2 * np.floor(x @ weights / width) + good, return_inverse=True)
    a, b = np.triu_indices(x.shape[1])
    sums = np.zeros((len(ranges), 1 + x.shape[1] + len(a)))
    np.add.at(sums, at, np.column_stack([np.ones(len(x)), x, x[:, a] * x[:, b]]))
    return np.column_stack([ranges, sums])


def _means(sums: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of documents, mean features and mean products of features of each row of ``range_sums``."""
    n, products = sums[:, 1], np.zeros((len(sums), size, size))
    a, b = np.triu_indices(size)
    products[:, a, b] = products[:, b, a] = sums[:, 2 + size :] / n[:, None]
    return n, sums[:, 2 : 2 + size] / n[:, None], products


def _fit_weights(summed: Callable[..., np.ndarray], size: int, penalty: float) -> tuple[np.ndarray, int]:
    """Weights of ``size`` features by Newton's method on the mean logistic loss of all pairs, and the number of junk documents.

    ``summed(centre, spread, weights, width)`` gives the ``range_sums`` of all
    labelled documents with standardised features. Without documents of both
    kinds the weights are zeros.
    """
    whole = summed(np.zeros(size), np.ones(size), np.zeros(size), 1.0)
    if len(whole) < 2:
        return np.zeros(size), 0
    n, means, products = _means(whole, size)
    centre = n @ means / n.sum()
    covariance = np.tensordot(n, products, 1) / n.sum() - np.outer(centre, centre)
    spread = np.maximum(np.sqrt(np.maximum(np.diag(covariance), 0)), 1e-6)
    covariance /= np.outer(spread, spread)
    w = np.zeros(size)
    for _ in range(50):
        deviation = np.sqrt(max(w @ covariance @ w, 0))
        sums = summed(centre, spread, w, deviation / RANGES or 1.0)
        (n_junk, junk, junk_products), (n_good, good, good_products) = (_means(sums[sums[:, 0] % 2 == kind], size) for kind in (0, 1))
        p = 1 / (1 + np.exp(-np.clip(np.subtract.outer(good @ w, junk @ w), -500, 500)))
        wrong = np.outer(n_good / n_good.sum(), n_junk / n_junk.sum()) * (1 - p)
        curve = wrong * p
        gradient = wrong.sum(1) @ good - wrong.sum(0) @ junk - penalty * w
        crossed = good.T @ curve @ junk
        hessian = np.tensordot(curve.sum(1), good_products, 1) + np.tensordot(curve.sum(0), junk_products, 1) - crossed - crossed.T
        step = np.linalg.solve(hessian + penalty * np.eye(size), gradient)
        w += step
        if np.abs(step).max() < 1e-3 * max(1, np.abs(w).max()):
            break
    # Rounded, so that the order in which documents were summed doesn't show.
    return np.round(w, 4) / spread, int(whole[0, 1])


def fit_ranking(x: np.ndarray, good: np.ndarray, penalty: float = 1e-3) -> Ranking:
    """Fit the weights to all pairs of a good and a junk document, given their features.

    Without documents of both kinds there is nothing to prefer: all scores are
    then equal and above the threshold.
    """
    weights, n_junk = _fit_weights(lambda centre, spread, w, width: range_sums((x - centre) / spread, good, w, width), x.shape[1], penalty)
    return Ranking(weights, float(np.sort(x @ weights)[n_junk - 1 : n_junk + 1].mean()) if n_junk else -1.0)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth whose labels are kept for tests."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", penalty: float = 1e-3) -> Ranking:
    """Fit a ranking on all labelled documents outside the test fifth, as ``fit_ranking`` does.

    ``labels`` has ``doc_id`` and ``quality``; null labels are left out. Texts are
    turned into features where they are read. Only sums by score range reach the
    driver.
    """
    ship_package(docs.sparkSession)
    known = labels.where("quality in (0, 1)").where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("labelled_id"), (F.col("quality") == 1).alias("good"))
    measured = docs.select(F.col(doc_id).alias("id"), F.arrow_udf(_feature_lists, "array<double>")(F.col(text)).alias("x"))
    rows = measured.join(known, F.col("id") == F.col("labelled_id")).select("good", "x").persist()
    size = len(FEATURES)
    columns = [f"c{i}" for i in range(2 + size + size * (size + 1) // 2)]

    def summed(centre: np.ndarray, spread: np.ndarray, w: np.ndarray, width: float) -> np.ndarray:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                good = batch.column("good").to_numpy(zero_copy_only=False)
                sums = range_sums((_matrix(batch.column("x")) - centre) / spread, good, w, width)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in sums.T], columns)

        parts = rows.mapInArrow(partial, ", ".join(f"{c} double" for c in columns))
        return parts.groupBy("c0").agg(*[F.sum(c) for c in columns[1:]]).orderBy("c0").toPandas().to_numpy(float)

    # Features and scores are stored by jobs of their own: a task with two Python steps keeps two workers in memory.
    try:
        with text_batches(docs.sparkSession):
            rows.count()
            weights, n_junk = _fit_weights(summed, size, penalty)
            if not n_junk:
                return Ranking(weights, -1.0)
            values = rows.select(F.arrow_udf(lambda x: pa.array(_matrix(x) @ weights), "double")("x").alias("value")).persist()
            try:
                return Ranking(weights, middle(values, n_junk))
            finally:
                values.unpersist()
    finally:
        rows.unpersist()


def middle(values: DataFrame, k: int) -> float:
    """The mean of the ``k``-th lowest ``value`` and the next one; there must be more than ``k``.

    Each pass counts the values in a thousand ranges and goes on in the range of the ``k``-th.
    """
    value = F.col("value")
    low, high, n = values.agg(F.min(value), F.max(value), F.count(value)).first()
    below = 0
    while low < high:
        part = F.floor((value - low) / (high - low) * 1000)
        for _, n, first, last in values.where(value.between(low, high)).groupBy(part).agg(F.count(value), F.min(value).alias("first"), F.max(value)).orderBy("first").collect():
            if below + n >= k:
                low, high = first, last
                break
            below += n
    return low if below + n > k else (low + values.where(value > low).agg(F.min(value)).first()[0]) / 2


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), len(FEATURES))


def _feature_lists(texts: pa.Array) -> pa.Array:
    x = features(texts)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))


def score(text: Column, ranking: Ranking) -> Column:
    """The probability-like quality of each text, from 0 to 1."""
    return F.arrow_udf(lambda texts: pa.array(ranking.probability(features(texts))), "double")(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document, and whether its label was kept from training."""
    docs = table(spark, tables_dir, "documents")
    ranking = train(docs, table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), ranking).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def keep_ranked_documents(docs: DataFrame, ranking: Ranking, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least the threshold, with their own columns."""
    return docs.where(score(F.col(text), ranking) >= THRESHOLD)
