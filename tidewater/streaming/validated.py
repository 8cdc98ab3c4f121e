"""Registry-checked streaming ingest that re-reads the registry at every micro-batch.

A schema registered while the stream runs (a new writer version) is picked up
by the next batch without a restart: the per-batch handler loads the registry
table, decodes the batch by header id into the reader's shape, and appends
both zones (partitioned by zone) with the error code and the original bytes
kept on dead-letter rows. Each batch has a folder of its own that a retry of the
batch replaces, and repeated log rows are removed on reading, so the stream
needs no state and drops no late message.

The handler runs through ``foreachBatch``, which needs PySpark's callback
connection from the JVM to the driver's Python process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewater.sources.registry import load_registry


def validated_batch(spark: SparkSession, batch: DataFrame, registry_path: str, zones_root: str, batch_id: int) -> None:
    """Decode one batch with the registry as it is now and store its zone rows in place of an earlier attempt's."""
    from tidewater.plans.ingest import validated_rows
    from tidewater.sources.batches import write_batch

    reg = load_registry(spark, registry_path)
    write_batch(validated_rows(batch, reg), zones_root, f"{batch_id:012d}")


def start_validated_stream(
    spark: SparkSession,
    stream: DataFrame,
    registry_path: str,
    zones_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the registry-checked ingest of a log stream."""
    messages = stream.select("topic", "partition", "offset", "key", "value", "timestamp")

    def handle(batch: DataFrame, batch_id: int) -> None:
        validated_batch(spark, batch, registry_path, zones_root, batch_id)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
