"""Shards of near equal bytes, tokens and rows, by vector bin packing.

Words stand in for tokens, so no vocabulary is needed; a text without spaces counts
as one. Documents with equal text form a group and stay together. Groups are dealt into
a fixed number of bundles by a hash; a bundle's bytes, tokens and rows are its
size vector. Bundles, and groups too large for a bundle, are placed one by one,
largest first, in the shard where the dot product of their vector with the
shard's residual capacity is highest. The number of things placed is bounded, so
this part is the same small step for any corpus; all else is counted and joined
by Spark.

Only a group with more bytes, tokens or rows than a shard has room for is split, by
document, into as few slices as fit.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.quality_rules import SPACE
from tidewater.llm.storage import Workspace, table

SHARDS = 24
BUNDLES = 1 << 14
# Bytes that each row takes besides its text.
ROW_BYTES = 8
# How much bytes, tokens and rows count in the dot product; bytes shall be near equal above all.
WEIGHTS = (64.0, 1.0, 1.0)


def assign(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of ``sizes`` (bytes, tokens, rows), by the dot product with what each shard has left.

    All dimensions count in shares of a shard's capacity. A shard that a large group
    has overfilled with tokens or rows still takes its share of bytes. Where several
    shards are equal, the first is taken.
    """
    capacity = np.maximum(sizes.sum(axis=0) / shards, 1)
    vectors = sizes / capacity
    weighted = vectors * WEIGHTS
    left, lowest = np.ones((shards, sizes.shape[1])), (-np.inf, 0, 0)
    out = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-vectors.max(axis=1), kind="stable"):
        best = int(np.argmax(np.maximum(left, lowest) @ weighted[i]))
        out[i] = best
        left[best] -= vectors[i]
    return out


def shard_documents(docs: DataFrame, work: Workspace, shards: int = SHARDS, bundles: int = BUNDLES,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, size, n_tokens, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes and eight more; a null text has none and
    is equal to other null texts only. Slots number a shard's documents from 0
    without gaps.
    """
    raw = F.col(text).cast("binary")
    rows = work.stage(docs.select(
        F.col(doc_id).alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.coalesce(F.size(F.array_remove(F.split(text, SPACE), "")), F.lit(0)).cast("long").alias("n_tokens"),
        F.coalesce(F.crc32(raw), F.lit(0)).alias("text_crc32"), F.xxhash64(text, F.crc32(raw)).alias("same")), "rows")
    total = rows.agg(F.sum("size"), F.sum("n_tokens"), F.count("*")).first()
    if not total[2]:
        return rows.select("doc_id", "size", "n_tokens", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))

    # Groups above a quarter of a shard are placed by themselves; there are at most 4 * shards of them in each dimension.
    share = F.greatest(*[F.col(c) * float(shards) / max(1, t) for c, t in zip(("b", "t", "r"), total, strict=True)])
    groups = rows.groupBy("same").agg(F.sum("size").alias("b"), F.sum("n_tokens").alias("t"), F.count("*").alias("r"))
    slices = F.ceil(share - 1e-9)
    large = groups.where(share > 0.25).select("same", slices.alias("slices"), (1 + F.floor(F.col("r") * bundles / total[2] / slices)).alias("parts"))
    large = work.stage(large, "large")
    # A unit is placed as a whole; a bundle is what one task numbers.
    slice_ = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("slices"))
    dealt = rows.join(F.broadcast(large), "same", "left").select(
        "doc_id", "size", "n_tokens", "text_crc32",
        F.when(F.col("slices").isNull(), F.pmod("same", F.lit(bundles))).otherwise(F.xxhash64("same", slice_)).alias("unit"),
        F.when(F.col("slices").isNull(), F.lit(-1)).otherwise(F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("parts"))).alias("part"))
    dealt = work.stage(dealt, "dealt")
    bundle = dealt.groupBy("unit", "part").agg(F.sum("size").alias("b"), F.sum("n_tokens").alias("t"), F.count("*").alias("r")).toPandas()
    bundle = bundle.sort_values(["unit", "part"], kind="stable").reset_index(drop=True)
    unit, at = np.unique(bundle["unit"].to_numpy(), return_inverse=True)
    sizes = np.stack([np.bincount(at, bundle[c].to_numpy(float), len(unit)) for c in ("b", "t", "r")], axis=1)
    bundle["shard"] = assign(sizes, shards)[at]
    bundle["first"] = bundle.groupby("shard")["r"].cumsum() - bundle["r"]
    where = docs.sparkSession.createDataFrame(bundle[["unit", "part", "shard", "first"]], "unit long, part long, shard int, first long")
    number = F.row_number().over(Window.partitionBy("unit", "part").orderBy("doc_id", "text_crc32"))
    return (dealt.withColumn("number", number).join(F.broadcast(where), ["unit", "part"])
            .select("doc_id", "size", "n_tokens", "text_crc32", "shard", (F.col("first") + F.col("number") - 1).alias("slot")))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    placed = shard_documents(table(spark, tables_dir, "documents"), Workspace(spark, "sharded_documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "n_tokens")
