"""Removal of passages that an earlier document holds already.

A window is 50 consecutive words of one document. A word goes when a window that
covers it, word by word, also stands in a document with a smaller id. Windows of
all documents are compared like this:

* The minimiser of a window is the smallest hash of its 12-word runs. Consecutive
  windows mostly share it, and equal windows always do.
* Windows can only repeat where two documents have a minimiser in common, so that
  the narrow table of minimisers decides which places are looked at.
* There, consecutive windows with one minimiser travel as one packed string to
  the minimiser's bucket, which sorts its windows and finds the first owner of each.
* A minimiser with more text than one task should hold, such as that of a very
  common passage, sends its windows singly, as digests of 128 bits; these are
  counted before and after they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import Workspace, table
from tidewater.llm.words import slices, split_words, windows, word_hashes
from tidewater.session import ship_package

WIDTH = 50
# Words of the runs whose smallest hash is a window's minimiser.
GRAM = 12
# Words that one bucket task sorts at a time, and above which a single minimiser sends its windows singly.
TASK_WORDS = 1_000_000
RANGE = "id long, mark long, first int, past int"


def smallest(values: np.ndarray, span: int) -> np.ndarray:
    """The minimum of each run of ``span`` values, by its first."""
    have = 1
    while have < span:
        step = min(have, span - have)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        have += step
    return values


def minimiser_runs(hashes: np.ndarray, starts: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser in texts whose words lie one after the other.

    Returns the text of each run, its first word within the text, its number of
    windows and the minimiser.
    """
    low = smallest(windows(hashes, gram), width - gram + 1)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    inside = np.flatnonzero(text[: len(low)] == text[width - 1 :])  # windows that do not pass the end of their text
    low, owner = low[inside], text[inside]
    new = np.ones(len(inside), bool)
    new[1:] = (low[1:] != low[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return owner[at], inside[at] - starts[owner[at]], np.diff(np.append(at, len(inside))), low[at].view(np.int64)


def window_numbers(codes: np.ndarray, width: int) -> np.ndarray:
    """A number for each run of ``width`` codes, equal for equal runs only: pairs are sorted and numbered, then pairs of pairs."""
    span = 1
    while span < width:
        step = min(span, width - span)
        if len(codes) <= step:
            return codes[:0]
        codes = np.unique(codes[:-step] * (np.int64(codes.max()) + 1) + codes[step:], return_inverse=True)[1].astype(np.int64)
        span += step
    return codes


def _joined(words: pa.Array, counts: np.ndarray) -> pa.Array:
    """The words as one text per count, with single spaces."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), words), " ")


def _spread_out(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its count."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def runs(docs: DataFrame, width: int, gram: int) -> DataFrame:
    """The minimiser runs of all texts: id, mark, first (word), n (windows), low (minimiser)."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column("text")):
                words, starts = split_words(part, lower=False)
                owner, first, n, low = minimiser_runs(word_hashes(words), starts, width, gram)
                yield pa.record_batch([batch.column("id").take(pa.array(owner + at)), batch.column("mark").take(pa.array(owner + at)),
                                       pa.array(first, pa.int32()), pa.array(n, pa.int32()), pa.array(low)], names=["id", "mark", "first", "n", "low"])

    return docs.mapInArrow(found, "id long, mark long, first int, n int, low long")


def packed(docs: DataFrame, width: int) -> DataFrame:
    """The chosen runs (array ``runs``) of each text as packed strings; those marked ``single`` as one digest (d1, d2) per window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["low", "id", "mark", "first", "words", "d1", "d2"]
        for batch in batches:
            for at, part in slices(batch.column("text")):
                words, starts = split_words(part, lower=False)
                lists = batch.column("runs").slice(at, len(part))
                run = lists.flatten()
                first, n, low = (run.field(k).to_numpy(zero_copy_only=False) for k in ("first", "n", "low"))
                single = run.field("single").to_numpy(zero_copy_only=False)
                owner = np.repeat(np.arange(len(part)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
                ids, marks = (batch.column(k).take(pa.array(owner + at)) for k in ("id", "mark"))
                place = starts[owner] + first

                keep = np.flatnonzero(~single)
                for some in np.array_split(keep, 1 + int(n[keep].sum() + width * len(keep)) // TASK_WORDS):
                    length = n[some].astype(np.int64) + width - 1
                    texts = _joined(words.dictionary.take(words.indices.take(pa.array(_spread_out(place[some], length)))), length)
                    rows = pa.array(some)
                    none = pa.nulls(len(some), pa.int64())
                    yield pa.record_batch([pa.array(low[some]), ids.take(rows), marks.take(rows), pa.array(first[some], pa.int32()), texts, none, none], names=names)
                if single.any():
                    some = np.flatnonzero(single)
                    distinct = words.dictionary.to_numpy(zero_copy_only=False).astype(object)
                    other = pd.util.hash_array(distinct, hash_key="passages, second", categorize=False)[words.indices.to_numpy()]
                    windows_at = _spread_out(place[some], n[some])
                    rows = np.repeat(some, n[some])
                    where = pa.array(rows)
                    digests = [pa.array(windows(h, width)[windows_at].view(np.int64)) for h in (word_hashes(words), other)]
                    yield pa.record_batch([pa.array(low[rows]), ids.take(where), marks.take(where), pa.array(windows_at - starts[owner[rows]], pa.int32()),
                                           pa.nulls(len(rows), pa.string()), *digests], names=names)

    return docs.mapInArrow(cut, "low long, id long, mark long, first int, words string, d1 long, d2 long")


def _repeats_in_bucket(width: int):
    """A function that returns the word ranges of a bucket's packed strings which a smaller id holds too."""

    def found(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        texts = rows.column("words")
        words, starts = split_words(texts.chunk(0) if texts.num_chunks else pa.array([], pa.string()), lower=False)
        number = window_numbers(words.indices.to_numpy().astype(np.int64), width)
        owner = np.repeat(np.arange(rows.num_rows), np.diff(starts))
        inside = np.flatnonzero(owner[: len(number)] == owner[width - 1 :])
        number, owner = number[inside], owner[inside]
        ids = rows.column("id").to_numpy()[owner]
        order = np.lexsort((ids, number))
        new = np.ones(len(order), bool)
        new[1:] = number[order][1:] != number[order][:-1]
        least = np.empty(len(order), np.int64)
        least[order] = ids[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        again = np.flatnonzero(ids > least)
        owner, at = owner[again], inside[again]
        new = np.ones(len(again), bool)
        new[1:] = (at[1:] != at[:-1] + 1) | (owner[1:] != owner[:-1])
        head = np.flatnonzero(new)
        tail = np.append(head[1:], len(again))[: len(head)] - 1
        base = rows.column("first").to_numpy()[owner[head]] - starts[owner[head]]
        where = pa.array(owner[head])
        return pa.table({"id": rows.column("id").take(where), "mark": rows.column("mark").take(where),
                         "first": pa.array(base + at[head], pa.int32()), "past": pa.array(base + at[tail] + width, pa.int32())})

    return found


def repeated_ranges(docs: DataFrame, work: Workspace, width: int = WIDTH, gram: int = GRAM, task_words: int = TASK_WORDS) -> DataFrame:
    """The word ranges of each text (id, mark, text) that a smaller id holds too: id, mark, first, past (exclusive)."""
    placed = work.stage(runs(docs, width, gram), "runs")
    common = placed.groupBy("low").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.sum(F.col("n") + width - 1).alias("words"))
    common = work.stage(common.where("least < most").select("low", "words"), "common")
    chosen = placed.join(common, "low").groupBy("id", "mark").agg(
        F.collect_list(F.struct("first", "n", "low", (F.col("words") > task_words).alias("single"))).alias("runs"))
    strings = work.stage(packed(docs.join(work.stage(chosen, "chosen"), ["id", "mark"]), width), "packed")

    total = common.where(F.col("words") <= task_words).agg(F.sum("words")).first()[0] or 0
    buckets = 1 + total // task_words
    sorted_ = (strings.where("words is not null").withColumn("bucket", F.pmod("low", F.lit(buckets)))
               .groupBy("bucket").applyInArrow(_repeats_in_bucket(width), RANGE))
    single = strings.where("words is null")
    owners = single.groupBy("d1", "d2").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    later = single.join(owners, ["d1", "d2"]).where("id > least").select("id", "mark", "first", (F.col("first") + width).alias("past"))
    return sorted_.unionByName(later)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, part in slices(batch.column("text")):
            words, starts = split_words(part, lower=False)
            lists = batch.column("ranges").slice(at, len(part))
            cut = lists.flatten()
            owner = np.repeat(np.arange(len(part)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
            change = np.zeros(len(words) + 1, np.int64)
            for field, by in (("first", 1), ("past", -1)):
                np.add.at(change, starts[owner] + cut.field(field).to_numpy(zero_copy_only=False).astype(np.int64), by)
            keep = np.cumsum(change)[:-1] == 0
            kept = np.concatenate(([0], np.cumsum(keep)))[starts]
            n, left = np.diff(starts), np.diff(kept)
            texts = _joined(words.dictionary.take(words.indices.filter(pa.array(keep))), left)
            yield pa.record_batch([batch.column("doc_id").slice(at, len(part)), pa.array(n, pa.int64()), pa.array(n - left, pa.int64()), texts],
                                  names=["doc_id", "n_words", "n_removed", "text"])


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH, gram: int = GRAM,
                              task_words: int = TASK_WORDS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed and the text that is left, its words joined by single spaces.

    A null text counts as empty. Texts shorter than a window stay as they are.
    Rows with one id never remove each other's words; a row without an id comes
    after all others.
    """
    ship_package(docs.sparkSession)
    work = Workspace(docs.sparkSession, "repeated_passages")
    last: Column = F.lit(2**63 - 1)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(doc_id).cast("long"), last).alias("id"),
                       F.xxhash64(text).alias("mark"), F.col(text).alias("text"))
    ranges = repeated_ranges(rows.select("id", "mark", "text"), work, width, gram, task_words)
    ranges = work.stage(ranges.groupBy("id", "mark").agg(F.collect_list(F.struct("first", "past")).alias("ranges")), "ranges")
    return (rows.join(ranges, ["id", "mark"], "left").select("doc_id", "text", "ranges")
            .mapInArrow(_without, "doc_id long, n_words long, n_removed long, text string"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of all documents, and a digest of what is left of each when passages of earlier ones are removed."""
    left = without_repeated_passages(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
