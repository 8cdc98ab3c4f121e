"""Byte-level BPE encoding and decoding, with long texts encoded in parallel.

A long text is cut into overlapping chunks that are pre-tokenised apart. A
chunk's first pre-tokens may be wrong, because it can start inside one. But once
a boundary found from there is also found by the chunk before it, all later ones
agree: a pre-token depends only on the text from its start. The first common
boundary in the overlap that follows no white space is where the two chunks are
stitched; each chunk then encodes the text between its two seams. (White space at
the end of a text is split otherwise than before a word.) A text with an overlap
without such a boundary, such as one endless word, is encoded as a whole.

Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import Workspace, table
from tidewater.session import ship_package

RANKS = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16
OVERLAP = 1 << 10
# A boundary is certain when so many characters follow: the longest contraction has three.
AHEAD = 2


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The BPE of a rank file, loaded once per process."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def boundaries(text: str, start: int, end: int) -> list[int]:
    """Where pre-tokens of ``text`` end, if split from ``start``, before ``end``; only certain ones."""
    return [m.end() for m in regex.finditer(SPLIT, text, pos=start) if m.end() <= min(end, len(text) - AHEAD)]


def _chunks(docs: DataFrame, doc_id: str, text: str, chunk: int, overlap: int) -> DataFrame:
    """Overlapping chunks of each text longer than ``chunk``: row, doc_id, n, start, body."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, key, value in zip(*(batch.column(i) for i in range(3)), strict=True):
                t = value.as_py()
                for n, start in enumerate(range(0, len(t), chunk)):
                    yield pa.record_batch({"row": pa.array([row.as_py()], pa.int64()), "doc_id": pa.array([key.as_py()], pa.int64()),
                                           "n": pa.array([n], pa.int32()), "start": pa.array([start], pa.int64()),
                                           "body": pa.array([t[start : start + chunk + overlap]])})

    long_ = docs.where(F.length(text) > chunk).select("row", F.col(doc_id).cast("long"), text)
    return long_.mapInArrow(cut, "row long, doc_id long, n int, start long, body string")


def encode_long(docs: DataFrame, work: Workspace, ranks: str, doc_id: str = "doc_id", text: str = "text",
                chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Row, doc_id and ids of each text longer than ``chunk`` characters. ``docs`` has a unique column ``row``."""
    def heads(bodies: pa.Array) -> pa.Array:
        return pa.array([[p for p in boundaries(t, 0, overlap) if not t[p - 1].isspace()] for t in bodies.to_pylist()], pa.list_(pa.int32()))

    def tails(bodies: pa.Array) -> pa.Array:
        # From the last boundary before the next chunk on; the splits up to there are this chunk's own.
        return pa.array([[p - chunk for p in boundaries(b.as_py(), 0, chunk + overlap) if p >= chunk] for b in bodies], pa.list_(pa.int32()))

    parts = work.stage(_chunks(docs, doc_id, text, chunk, overlap).repartition("row", "n")
                       .withColumn("head", F.arrow_udf(heads, "array<int>")("body")).withColumn("tail", F.arrow_udf(tails, "array<int>")("body")), "chunks")
    order = Window.partitionBy("row").orderBy("n")
    seams = (parts.select("row", "n", "head", "tail")
             .withColumn("seam", F.when(F.col("n") == 0, 0).otherwise(F.array_min(F.array_intersect(F.lag("tail").over(order), "head"))))
             .withColumn("next", F.lead("seam").over(order)).withColumn("last", F.lead("n").over(order).isNull())
             .withColumn("whole", F.max(F.col("seam").isNull()).over(Window.partitionBy("row")))
             .select("row", "n", "seam", "next", "last", "whole"))

    def encode(bodies: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        bpe = encoding(ranks)
        return pa.array([bpe.encode_ordinary(b.as_py()[s.as_py() : e.as_py()]) for b, s, e in zip(bodies, starts, ends, strict=True)], pa.list_(pa.int32()))

    stitched = (parts.join(seams.where("not whole"), ["row", "n"])
                .withColumn("end", F.when(F.col("last"), F.lit(2**31 - 1)).otherwise(F.col("next") + chunk))
                .withColumn("ids", F.arrow_udf(encode, "array<int>")("body", "seam", "end"))
                .groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.struct("n", "ids"))).alias("parts"))
                .select("row", "doc_id", F.flatten(F.transform("parts", lambda p: p["ids"])).alias("ids")))
    whole = docs.join(seams.where("whole").select("row").distinct(), "row", "left_semi")
    return stitched.unionByName(whole.select("row", F.col(doc_id).cast("long").alias("doc_id"), encoded(F.col(text), ranks).alias("ids")))


def encoded(text: Column, ranks: str) -> Column:
    """The token ids of each text as a whole; null counts as empty."""

    def encode(texts: pa.Array) -> pa.Array:
        bpe = encoding(ranks)
        rows = [np.array(bpe.encode_ordinary(t.as_py() or ""), np.int32) for t in texts]
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(np.concatenate(rows or [np.zeros(0, np.int32)])))

    # Not to be repeated for each use of the ids.
    return F.arrow_udf(encode, "array<int>").asNondeterministic()(text)


def decoded(ids: Column, ranks: str) -> Column:
    """The bytes that token ids stand for; null counts as no ids."""

    def decode(rows: pa.Array) -> pa.Array:
        bpe = encoding(ranks)
        return pa.array([bpe.decode_bytes(r.as_py() or []) for r in rows], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


def encode_documents(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Doc_id and ids of every row of ``docs``; null and empty texts have no ids."""
    ship_package(docs.sparkSession)
    work = Workspace(docs.sparkSession, "encode_documents")
    docs = docs.select(doc_id, text)
    short = F.coalesce(F.length(text), F.lit(0)) <= chunk
    # Long texts are few or large enough to be stored once more; that gives each a lasting number.
    long_ = work.stage(docs.where(~short).withColumn("row", F.monotonically_increasing_id()), "long")
    return docs.where(short).select(F.col(doc_id).cast("long").alias("doc_id"), encoded(F.col(text), ranks).alias("ids")).unionByName(
        encode_long(long_, work, ranks, doc_id, text, chunk, overlap).drop("row"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document.

    The ranks are those in the folder that TOKENIZER_DIR names.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    ids = encode_documents(table(spark, tables_dir, "documents"), ranks)

    def digests(rows: pa.Array) -> pa.Array:
        bpe = encoding(ranks)
        numerals = [str(i) for i in range(bpe.n_vocab)]
        out = []
        ends, flat = rows.offsets.to_numpy() - rows.offsets[0].as_py(), rows.flatten().to_numpy()
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            ids = flat[a:b].tolist()
            out.append({"ids": hashlib.sha256(",".join([numerals[i] for i in ids]).encode()).hexdigest(),
                        "bytes": hashlib.sha256(bpe.decode_bytes(ids)).hexdigest()})
        return pa.array(out, pa.struct([("ids", pa.string()), ("bytes", pa.string())]))

    found = F.arrow_udf(digests, "struct<ids: string, bytes: string>").asNondeterministic()("ids")
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), found.alias("sha")).select(
        "doc_id", "n_tokens", F.col("sha.ids").alias("ids_sha256"), F.col("sha.bytes").alias("decoded_sha256"))
