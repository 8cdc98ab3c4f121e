"""Packing of tokenised documents into training sequences of a fixed size.

Documents longer than a sequence are cut into full pieces and a rest. Every
piece goes, largest first, to the place that the sum-of-squares rule chooses: of
all open sequences it could fit in, and a new one, that which leaves the smallest
sum of squared numbers of open sequences per remaining gap. Pieces are packed in
groups of bounded size, side by side; the sequences that a group leaves open are
taken apart and packed again together with those of other groups.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import Workspace, table
from tidewater.llm.word_tokens import word_tokenizer
from tidewater.session import ship_package

SIZE = 4096
# Pieces that one task packs at a time.
GROUP = 100_000
VOCABULARY = "word_bpe_49k.json"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack(lengths: np.ndarray, size: int = SIZE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece by the sum-of-squares rule, and the fill of each sequence.

    Pieces are taken from the longest to the shortest; equal ones in the given order.
    """
    where, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_with: list[list[int]] = [[] for _ in range(size + 1)]  # sequences by remaining gap
    count = np.zeros(size + 1, np.int64)
    fill: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        # Moving a sequence from gap g to g - need changes the sum by 2 * (n[g - need] - n[g]) + 2.
        change = 2 * (count[: size - need + 1] - count[need:]) + 2
        change[0] = 1 - 2 * count[need]  # a full sequence is open no more
        change[count[need:] == 0] = size * size
        change[size - need] = 2 * count[size - need] + 1 if need < size else 0  # a new sequence
        left = int(np.argmin(change))
        if left == size - need:
            s = len(fill)
            fill.append(0)
        else:
            s = open_with[left + need].pop()
            count[left + need] -= 1
        where[i], offsets[i] = s, fill[s]
        fill[s] += need
        if left:
            open_with[left].append(s)
            count[left] += 1
    return where, offsets, np.array(fill, np.int64)


def pieces(docs: DataFrame, vocabulary: str, size: int = SIZE, doc_id: str = "doc_id", text: str = "text", end_id: int = 1,
           with_ids: bool = False) -> DataFrame:
    """The pieces of each document: id, piece number, start, length and a checksum of the ids; the ids too if asked for.

    A document is its text's ids and ``end_id``; a null text counts as empty, so
    that no document is without a piece.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokenizer(vocabulary)
        for batch in batches:
            rows: list[tuple] = []
            for key, ids in zip(batch.column(0).to_pylist(), tokens.encode(batch.column(1)), strict=True):
                ids = np.append(ids, end_id).astype("<u4")
                for n, start in enumerate(range(0, len(ids), size)):
                    part = ids[start : start + size]
                    rows.append((key, n, start, len(part), zlib.crc32(part.tobytes()), *([part.astype(np.int32)] if with_ids else [])))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            columns = list(zip(*rows, strict=True)) or [[]] * (5 + with_ids)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=False)], names=names[: len(columns)])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(cut, PIECES + (", ids array<int>" if with_ids else ""))


def place(cut: DataFrame, work: Workspace, size: int = SIZE, group: int = GROUP) -> DataFrame:
    """Add sequence_id and offset to each piece. ``cut`` has the columns of ``pieces``, without ids.

    Pieces of full length are sequences of their own. The others are dealt to
    groups by a hash; what a group leaves less than nine tenths full is packed
    again in a second, smaller round.
    """
    def packed(table_: pa.Table) -> pa.Table:
        order = table_.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        where, offsets, fill = pack(order.column("length").to_numpy(), size)
        first = order.column("group")[0].as_py()
        return (order.append_column("sequence_id", pa.array(where * 2**21 + first))
                .append_column("offset", pa.array(offsets)).append_column("fill", pa.array(fill[where])))

    schema = PIECES + ", group long, sequence_id long, offset long, fill long"

    def deal(rows: DataFrame, first: int) -> DataFrame:
        groups = -(-rows.count() // group) or 1
        dealt = rows.withColumn("group", first + F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
        return work.stage(dealt.groupBy("group").applyInArrow(packed, schema), "packed"), first + groups

    part = cut.where(F.col("length") < size)
    done, used = deal(part, 1)
    loose = F.col("fill") < 0.9 * size
    again, _ = deal(done.where(loose).select(cut.columns), used)
    full = (cut.where(F.col("length") == size)
            .withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))
    keep = [*cut.columns, "sequence_id", "offset"]
    return work.stage(full.select(keep), "full").unionByName(done.where(~loose).select(keep)).unionByName(again.select(keep))


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SIZE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each piece of each document goes: the columns of ``pieces``, sequence_id and offset."""
    work = Workspace(docs.sparkSession, "pack_documents")
    return place(work.stage(pieces(docs, vocabulary, size, doc_id, text), "pieces"), work, size)


def sequences(docs: DataFrame, placed: DataFrame, vocabulary: str, size: int = SIZE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of each packed sequence: sequence_id, ids."""
    ids = pieces(docs, vocabulary, size, doc_id, text, with_ids=True).select("doc_id", "piece", "ids")
    return (placed.join(ids, ["doc_id", "piece"]).groupBy("sequence_id")
            .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])).alias("ids")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents by the word vocabulary in the folder that TOKENIZER_DIR names."""
    return pack_documents(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
