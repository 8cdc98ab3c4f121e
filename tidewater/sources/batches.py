"""A store of batches in which a repeated batch replaces its earlier attempts.

Each attempt at a batch writes a new folder, ``batch=<id>/attempt=<n>``, and then
its rows in the index: the offsets that it holds of each partition. Only attempts in
the index count, and of a batch the newest. So a failed write is never seen, a
retry never adds to it, and nothing stored is changed. The index also tells which
batches can hold given offsets, so that no other batch has to be opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import concurrent_writers
from tidewater.sources.files import exists, list_dirs

# One row without a topic for each attempt, and one for each partition that it has rows of.
INDEX_SCHEMA = "batch string, attempt int, topic string, partition int, low long, high long"


def offset_ranges(rows: DataFrame) -> DataFrame:
    """The lowest and highest offset of each topic partition."""
    return rows.groupBy("topic", "partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))


def write_batch(rows: DataFrame, root: str, batch_id: str) -> None:
    """Store the rows of a batch, partitioned by ``zone``, as its newest attempt."""
    spark = rows.sparkSession
    n = 1 + max((int(d.removeprefix("attempt=")) for d in list_dirs(spark, f"{root}/batch={batch_id}") if d.startswith("attempt=")), default=0)
    folder = f"{root}/batch={batch_id}/attempt={n:06d}"
    with concurrent_writers(spark, 2):
        rows.write.mode("errorifexists").partitionBy("zone").parquet(folder)
    index = spark.createDataFrame([(batch_id, n, None, None, None, None)], INDEX_SCHEMA)
    # An empty attempt has no zone folder and so nothing to read.
    if any(d.startswith("zone=") for d in list_dirs(spark, folder)):
        held = offset_ranges(spark.read.parquet(folder)).select(F.lit(batch_id).alias("batch"), F.lit(n).alias("attempt"), "topic", "partition", "low", "high")
        index = index.unionByName(held)
    index.coalesce(1).write.mode("append").parquet(f"{root}/index")


def batch_folders(spark: SparkSession, root: str, without: str | None = None, within: DataFrame | None = None) -> list[str]:
    """The folders of all batches but ``without`` that hold rows; with ``within`` (offset ranges) only those that can share an offset with it."""
    if not exists(spark, f"{root}/index"):
        return []
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{root}/index")
    newest = index.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    held = index.where("topic is not null").join(newest, ["batch", "attempt"])
    if without is not None:
        held = held.where(F.col("batch") != without)
    if within is not None:
        asked = within.select("topic", "partition", F.col("low").alias("from"), F.col("high").alias("to"))
        held = held.join(asked, ["topic", "partition"]).where("low <= to and high >= from")
    return sorted(f"{root}/batch={r['batch']}/attempt={r['attempt']:06d}" for r in held.select("batch", "attempt").distinct().collect())


def read_batches(spark: SparkSession, root: str, without: str | None = None, within: DataFrame | None = None) -> DataFrame | None:
    """The rows of the batches that ``batch_folders`` names; None where there are none."""
    folders = batch_folders(spark, root, without, within)
    if not folders:
        return None
    rows = spark.read.option("basePath", root).parquet(*folders).drop("batch", "attempt")
    return rows.withColumn("zone", F.col("zone").cast("string"))
