"""Streaming ingest: a log stream routed into the raw and dead-letter zones.

The default sink is one Parquet file sink partitioned by ``zone``: each
micro-batch decodes once and commits both zones together with the checkpoint,
so a restart neither repeats nor skips input. What a run has stored can be printed
afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.avro_schema import Node
from tidewater.operators.routing import DLQ, RAW, ZONE_COLUMNS, ingest_transform
from tidewater.session import concurrent_writers
from tidewater.sources.files import exists, list_files


def start_stream_ingest(stream: DataFrame, schema: Node, zones_root: str, checkpoint: str, available_now: bool = True, trigger_interval: str | None = None) -> StreamingQuery:
    """Start the ingest of a log stream into a zone-partitioned root."""
    zoned = ingest_transform(stream, schema)
    writer = (
        zoned.writeStream.format("parquet")
        .partitionBy("zone")
        .option("checkpointLocation", checkpoint)
        .option("path", zones_root)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    with concurrent_writers(stream.sparkSession, 2):
        return writer.start()


def batches_with_input(query: StreamingQuery) -> int:
    return sum(1 for p in query.recentProgress if (p.get("numInputRows") or 0) > 0)


def run_stream_ingest(spark: SparkSession, stream: DataFrame, schema: Node, zones_root: str, checkpoint: str) -> int:
    """Run the ingest until the input available now is consumed; returns the batches that had input."""
    query = start_stream_ingest(stream, schema, zones_root, checkpoint, available_now=True)
    query.awaitTermination()
    return batches_with_input(query)


def print_zones(spark: SparkSession, zones_root: str, after: int = 0, rows: int = 20) -> None:
    """Print a few dead letters and then a few orders of the files that were stored after a time (epoch milliseconds).

    Only the rows printed are read and sent to the driver; Spark's console sink
    would send it all rows.
    """
    stored = spark.read.parquet(zones_root).where(F.unix_millis("_metadata.file_modification_time") > after)
    for zone in (DLQ, RAW):
        stored.where(F.col("zone") == zone).select("zone", *ZONE_COLUMNS).show(rows)


def last_stored(spark: SparkSession, zones_root: str) -> int:
    """When the newest file of the zones was stored, in epoch milliseconds; 0 if there is none."""
    return max((at for _, _, at in list_files(spark, zones_root)), default=0) if exists(spark, zones_root) else 0
