"""Curated tables kept current by merging new rows into them, without deleting files.

The rows of a table lie in buckets by a hash of their key. A merge reads and
writes only the buckets that the new rows fall into, as ``<table>/merge=<n>``, and
then ``<table>/version=<n>``: a small manifest that names the folder of every
bucket and the batches merged so far. The manifest alone makes a merge count, so a
failed merge leaves the previous version current and readers never see a
half-written table. Files that no longer count stay until their owner removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources import files

VERSION_PREFIX = "version="
MERGE_PREFIX = "merge="
# Rows of a manifest: what is named (a bucket, a merged batch, the number of buckets), its name, and its folder if any.
MANIFEST = "kind string, name string, folder string"
BUCKET = "_bucket"


def current_version(spark: SparkSession, path: str) -> int | None:
    """Number of the newest committed version of the table, or None when it has none."""
    best = None
    for name in files.list_dirs(spark, path):
        if not name.startswith(VERSION_PREFIX):
            continue
        try:
            n = int(name[len(VERSION_PREFIX):])
        except ValueError:
            continue
        if files.exists(spark, f"{path}/{name}/_SUCCESS") and (best is None or n > best):
            best = n
    return best


def bucket_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder that holds each filled bucket of the current version."""
    n = current_version(spark, path)
    if n is None:
        return {}
    rows = spark.read.schema(MANIFEST).parquet(f"{path}/{VERSION_PREFIX}{n}").where("kind = 'bucket'").collect()
    return {int(r["name"]): r["folder"] for r in rows}


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a curated table, or None while it has none."""
    folders = bucket_folders(spark, path)
    return _read(spark, path, folders.values()) if folders else None


def _read(spark: SparkSession, path: str, folders) -> DataFrame:
    return spark.read.parquet(*[f"{path}/{folder}" for folder in sorted(folders)])


def _next_version(spark: SparkSession, path: str) -> int:
    """A version number that no merge has used yet, not even one that failed."""
    used = [name.partition("=")[2] for name in files.list_dirs(spark, path) if name.startswith((VERSION_PREFIX, MERGE_PREFIX))]
    return max((int(n) for n in used if n.isdigit()), default=-1) + 1


def merge_into(
    spark: SparkSession, path: str, new_rows: DataFrame, combine: Callable[[DataFrame], DataFrame], key: str,
    batch_id: str | None = None, buckets: int = 16,
) -> DataFrame:
    """Merge ``new_rows`` into the table at ``path`` as a new version; returns the new version.

    ``combine`` reduces current + new rows to the table, each ``key`` on its own, and
    must be order-independent (a keyed maximum or sum), so merging batches one by
    one gives the same table as merging them at once. A batch with a ``batch_id``
    is merged once: the table stays as it is when the batch comes again.
    ``buckets`` counts for a new table; take so many that a bucket holds some
    hundred megabytes.
    """
    n, new = current_version(spark, path), _next_version(spark, path)
    named = spark.createDataFrame([("buckets", str(buckets), None)], MANIFEST)
    if n is not None:
        named = spark.read.schema(MANIFEST).parquet(f"{path}/{VERSION_PREFIX}{n}").where("kind != 'bucket'")
        buckets = int(named.where("kind = 'buckets'").first()["name"])
    if batch_id is not None:
        if not named.where((F.col("kind") == "batch") & (F.col("name") == batch_id)).isEmpty():
            current = read_current(spark, path)
            return spark.createDataFrame([], combine(new_rows).schema) if current is None else current
        named = named.unionByName(spark.createDataFrame([("batch", batch_id, None)], MANIFEST))

    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    folders = bucket_folders(spark, path)
    rows = new_rows
    if folders:
        # Stored first, as the rows decide which buckets are read.
        incoming = f"{path}/{MERGE_PREFIX}{new}/incoming"
        combine(new_rows).write.parquet(incoming)
        rows = spark.read.parquet(incoming)
        touched = {r[0] for r in rows.select(bucket).distinct().collect()}
        old = [folder for b, folder in folders.items() if b in touched]
        if old:
            rows = _read(spark, path, old).unionByName(rows)
    table = combine(rows)
    target = f"{MERGE_PREFIX}{new}/table"
    table.withColumn(BUCKET, bucket).repartition(BUCKET).write.partitionBy(BUCKET).parquet(f"{path}/{target}")
    for name in files.list_dirs(spark, f"{path}/{target}"):
        folders[int(name.partition("=")[2])] = f"{target}/{name}"
    filled = spark.createDataFrame([("bucket", str(b), folder) for b, folder in sorted(folders.items())], MANIFEST)
    named.unionByName(filled).coalesce(1).write.parquet(f"{path}/{VERSION_PREFIX}{new}")
    return _read(spark, path, folders.values()) if folders else spark.createDataFrame([], table.schema)
