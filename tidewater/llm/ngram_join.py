"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 75 %. The join is exact:

* Documents with equal sets are one class from the start.
* Shingles are ordered rarest first, by a table of counts of fixed size that all
  documents fill. Similar sets must share a shingle among the first quarter of
  each (the prefix), so only prefixes are shuffled.
* A shared prefix shingle proposes a pair, which the length filter (sizes), the
  positional filter (what can still be common after the shared place) and the
  suffix filter (how the rest spreads over hash ranges) may rule out.
* What remains is verified once per pair, on the whole texts.

Only components are asked for, so pairs inside one component need no proof. A first
pass therefore compares each document with few others that share a shingle; it
links most copies at linear cost. The last pass takes every remaining pair of
different components, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.storage import Workspace, free_name, table
from tidewater.llm.words import shingle_sets
from tidewater.session import ship_package, text_batches

WIDTH = 5
# Documents link when SHARED * |A and B| >= ALIKE * |A or B|.
SHARED, ALIKE = 100, 75
CELL_BITS = 18
BLOCK = 1 << 12
# Up to so many ids (8 bytes each) are sent to every executor to pick their texts; beyond, a join picks them.
BROADCAST_IDS = 1_000_000


def count_cells(docs: DataFrame, text: str, width: int = WIDTH, bits: int = CELL_BITS) -> np.ndarray:
    """How many shingles of all documents fall into each of 2**bits hash ranges.

    The table has the same size for every corpus. Tasks send their counts in
    blocks, which are added up where each block is gathered.
    """

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for s in shingle_sets(batch.column(0), width):
                np.add.at(cells, (s >> np.uint64(64 - bits)).astype(np.int64), 1)
        blocks = cells.reshape(-1, BLOCK)
        yield pa.record_batch({"block": pa.array(range(len(blocks)), pa.int32()), "cells": pa.array([b.tobytes() for b in blocks], pa.binary())})

    def added(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BLOCK, np.int64)
        for batch in batches:
            for cells in batch.column("cells"):
                total += np.frombuffer(cells.as_buffer(), np.int64)
        yield pa.record_batch({"block": pa.array([key[0].as_py()], pa.int32()), "cells": pa.array([total.tobytes()], pa.binary())})

    schema = "block int, cells binary"
    parts = docs.select(text).mapInArrow(per_task, schema).groupBy("block").applyInArrow(added, schema).collect()
    return np.concatenate([np.frombuffer(r.cells, np.int64) for r in sorted(parts)]) if parts else np.zeros(1 << bits, np.int64)


def rarity(cells: np.ndarray) -> np.ndarray:
    """A class from 0 (rare) to 255 for each cell: the logarithm of its count above the usual one."""
    return np.minimum(8 * np.log2(1 + np.maximum(0, cells - np.median(cells))), 255).astype(np.uint64)


def spread(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of 2**k hash ranges, two to four on average, a byte each."""
    ranges = 1 << max(4, int(len(shingles) // 4).bit_length())
    while True:
        counts = np.bincount((shingles & np.uint64(ranges - 1)).astype(np.int64), minlength=ranges)
        if counts.max() < 256:
            return counts.astype(np.uint8).tobytes()
        ranges *= 2


def most_common(a: bytes, b: bytes) -> int:
    """How many shingles two sets can share at most, by their spreads; the finer one is folded to the other's ranges."""
    x, y = np.frombuffer(a, np.uint8).astype(np.int64), np.frombuffer(b, np.uint8).astype(np.int64)
    ranges = min(len(x), len(y))
    return int(np.minimum(x.reshape(-1, ranges).sum(axis=0), y.reshape(-1, ranges).sum(axis=0)).sum())


def signatures(docs: DataFrame, doc_id: str, text: str, classes: np.ndarray, width: int = WIDTH) -> DataFrame:
    """Per document: id, set size, two words of a digest of the set, its rarest shingles in order, and its spread over hash ranges."""
    import hashlib

    bits = np.uint64(64 - int(np.log2(len(classes))))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, prefixes, spreads = [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                n = len(s)
                order = np.argsort((classes[(s >> bits).astype(np.int64)] << np.uint64(56)) | (s >> np.uint64(8)), kind="stable")
                sizes.append(n)
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                prefixes.append(s[order[: n - (ALIKE * n + SHARED - 1) // SHARED + 1 if n else 0]].view(np.int64))
                spreads.append(spread(s))
            both = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            ragged = lambda parts, kind: pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), pa.array(np.concatenate(parts) if parts else [], kind))
            yield pa.record_batch({
                "doc_id": batch.column(0).cast(pa.int64()), "n": pa.array(sizes, pa.int64()), "d1": pa.array(both[:, 0]), "d2": pa.array(both[:, 1]),
                "prefix": ragged(prefixes, pa.int64()), "spread": pa.array(spreads, pa.binary())})

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(
        sign, "doc_id long, n long, d1 long, d2 long, prefix array<bigint>, spread binary")


def _overlap_needed(a: Column, b: Column) -> Column:
    return F.ceil((a + b) * ALIKE / F.lit(float(SHARED + ALIKE)) - 1e-9)


def _may_link(a: str, b: str) -> Column:
    """Length and positional filters for two postings of one shingle."""
    na, nb = F.col(f"{a}.n"), F.col(f"{b}.n")
    rest = F.least(na - F.col(f"{a}.place"), nb - F.col(f"{b}.place"))
    return (SHARED * F.least(na, nb) >= ALIKE * F.greatest(na, nb)) & (rest >= _overlap_needed(na, nb))


def _asked(pairs: DataFrame, rows: DataFrame, key: str, work: Workspace) -> DataFrame:
    """The rows whose ``key`` stands in a pair."""
    ids = work.stage(pairs.select(F.explode(F.array("a", "b")).alias(key)).distinct(), "asked")
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, "left_semi")


def verified(pairs: DataFrame, signed: DataFrame, docs: DataFrame, doc_id: str, text: str, work: Workspace, width: int = WIDTH) -> DataFrame:
    """The pairs (a, b) of ``pairs`` whose sets are similar enough, judged on the whole texts.

    Only texts that are still in question are moved, and as texts, which are
    smaller than their hashes.
    """
    pairs = work.stage(pairs, "pairs")
    side = lambda s: _asked(pairs, signed.select("rep", "n", "spread"), "rep", work).toDF(s, f"n{s}", f"s{s}")
    common = F.arrow_udf(lambda x, y: pa.array([most_common(a.as_py(), b.as_py()) for a, b in zip(x, y, strict=True)], pa.int64()), "long")
    open_pairs = work.stage(pairs.join(side("a"), "a").join(side("b"), "b")
                            .where(common("sa", "sb") >= _overlap_needed(F.col("na"), F.col("nb"))).select("a", "b"), "open_pairs")

    def same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, None
        for batch in batches:
            kept = []
            rights = shingle_sets(batch.column("tb"), width)
            for i, (a, right) in enumerate(zip(batch.column("a").to_pylist(), rights, strict=True)):
                if a != last:
                    last, left = a, next(shingle_sets(batch.column("ta").slice(i, 1), width))
                both = len(np.intersect1d(left, right, assume_unique=True))
                kept.append(SHARED * both >= ALIKE * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    texts = _asked(open_pairs, docs.select(F.col(doc_id).cast("long").alias("b"), F.col(text).alias("tb")), "b", work)
    left = texts.toDF("a", "ta")
    return open_pairs.join(texts, "b").join(left, "a").select("a", "b", "ta", "tb").mapInArrow(same, "a long, b long")


def _hub_pairs(postings: DataFrame) -> DataFrame:
    """Few pairs (a, b) per shingle that connect its components: each with the hub and with the one before it.

    A document that has the shingle early in its order has few rarer ones, like
    the original of many edited copies; the earliest is the hub. Of each
    component the earliest document stands for all.
    """
    spots = postings.groupBy("shingle", "component").agg(F.min(F.struct("place", "n", "rep")).alias("own"))
    order = Window.partitionBy("shingle").orderBy("own")
    return (spots.withColumn("before", F.lag("own").over(order)).withColumn("hub", F.first("own").over(order))
            .where("before is not null").select("own", F.explode(F.array("before", "hub")).alias("other"))
            .where(_may_link("own", "other")).select(F.col("other.rep").alias("a"), F.col("own.rep").alias("b")).where("a != b").distinct())


def _all_pairs(postings: DataFrame) -> DataFrame:
    """Every pair (a, b) of one shingle and two components that the filters leave."""
    x = postings.select("shingle", F.struct("place", "n", "rep").alias("x"), F.col("component").alias("cx"))
    y = postings.select("shingle", F.struct("place", "n", "rep").alias("y"), F.col("component").alias("cy"))
    return (x.join(y, "shingle").where((F.col("cx") < F.col("cy")) & _may_link("x", "y"))
            .select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b")).distinct())


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id.

    The component is the smallest id reachable by links. Documents without words
    have no shingles and link with nothing. Rows with one id count as one
    document where they link; a row without an id joins its exact copies only,
    and has no component of its own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with text_batches(spark):
        return _placed(docs.select(doc_id, text), doc_id, text, Workspace(spark, "similar_documents"))


def _placed(docs: DataFrame, doc_id: str, text: str, work: Workspace) -> DataFrame:
    """The rows of ``similar_documents``; all steps in Python have run when it returns."""
    signed = work.stage(signatures(docs, doc_id, text, rarity(count_cells(docs, text))), "signed")
    classes = work.stage(signed.where("n > 0").groupBy("d1", "d2").agg(F.min("doc_id").alias("rep")), "classes")
    chosen = classes.where("rep is not null").withColumnRenamed("rep", "doc_id")
    reps = signed.withColumnRenamed("doc_id", "rep")

    # Only shingles that two classes share in their prefixes matter from here on.
    spots = (signed.join(chosen, ["doc_id", "d1", "d2"], "left_semi")
             .select(F.col("doc_id").alias("rep"), "n", F.posexplode("prefix").alias("place", "shingle")))
    postings = work.stage(spots.withColumn("shared", F.count("*").over(Window.partitionBy("shingle"))).where("shared > 1").drop("shared"), "postings")
    near = work.stage(verified(_hub_pairs(postings.withColumn("component", F.col("rep"))), reps, docs, doc_id, text, work), "links")
    joined = work.stage(connected_components(near, work), "components")
    placed = (postings.join(joined.withColumnRenamed("node", "rep"), "rep", "left")
              .withColumn("component", F.coalesce("component", "rep")))
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = work.stage(placed.join(mixed.select("shingle"), "shingle"), "open_postings")

    # The links left run between components, which they join as if these were single nodes.
    links = verified(_all_pairs(placed), reps, docs, doc_id, text, work)
    ends = links.join(joined.toDF("a", "ca"), "a", "left").join(joined.toDF("b", "cb"), "b", "left")
    merged = connected_components(ends.select(F.coalesce("ca", "a").alias("a"), F.coalesce("cb", "b").alias("b")), work)

    of_class = (classes.select("d1", "d2", F.col("rep").alias("node")).join(joined, "node", "left")
                .select("d1", "d2", F.coalesce("component", "node").alias("node"))
                .join(merged, "node", "left").select("d1", "d2", F.coalesce("component", "node").alias("component_id")))
    return (signed.select("doc_id", "n", "d1", "d2").join(of_class, ["d1", "d2"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near duplicates of every document."""
    return similar_documents(table(spark, tables_dir, "documents"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document, that of the smallest id, left of each component.

    Of rows that repeat an id one stays. Rows without an id all stay, as nothing
    names them.
    """
    work = Workspace(docs.sparkSession, "drop_near_duplicates")
    placed = work.stage(similar_documents(docs, doc_id, text), "placed")
    key = free_name(docs, "placed_id")
    ids = placed.where("doc_id is not null").groupBy(F.col("doc_id").alias(key)).agg(
        F.min("component_id").alias("component"), F.count("*").alias("rows"))
    dropped = work.stage(ids.where(F.col(key) != F.col("component")).select(key), "dropped")
    repeated = work.stage(ids.where((F.col(key) == F.col("component")) & (F.col("rows") > 1)).select(key), "repeated")
    named = F.col(doc_id) == F.col(key)
    left = docs.join(dropped, named, "left_anti")
    if repeated.isEmpty():
        return left
    return left.join(repeated, named, "left_anti").unionByName(left.join(repeated, named, "left_semi").dropDuplicates([doc_id]))
