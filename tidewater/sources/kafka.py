"""Kafka topics as Spark sources and sinks.

These build the standard Kafka data source options. The envelope they return
has the same columns as a log table, so every job that reads a log table can
read a topic instead. They need the Kafka connector on the classpath
(``spark-sql-kafka``); without it Spark reports the ``kafka`` format as not
found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.log import ENVELOPE_COLUMNS


def _with_options(reader, servers: str, topics: list[str], options: dict[str, str] | None):
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", ",".join(topics))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader


def topic_stream(spark: SparkSession, servers: str, topics: list[str], starting: str = "earliest", max_offsets_per_trigger: int | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Stream topics from ``starting`` ('earliest', 'latest' or per-partition JSON) as envelope rows."""
    opts = {"startingOffsets": starting, **(options or {})}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return _with_options(spark.readStream, servers, topics, opts).load().select(*ENVELOPE_COLUMNS)


def topic_batch(spark: SparkSession, servers: str, topics: list[str], starting: str = "earliest", ending: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """Read topics between two positions as a bounded batch of envelope rows."""
    opts = {"startingOffsets": starting, "endingOffsets": ending, **(options or {})}
    return _with_options(spark.read, servers, topics, opts).load().select(*ENVELOPE_COLUMNS)


def starting_offsets(positions: DataFrame) -> DataFrame:
    """Positions (``topic, partition, start_offset``) as the text that the Kafka source takes to start there.

    One row per topic, and per value of any other columns. A partition without a
    position starts at its earliest offset, which the source calls -2. The source
    wants every partition of a topic named.
    """
    by = [c for c in positions.columns if c not in ("partition", "start_offset")]
    entry = F.concat(F.lit('"'), F.col("partition").cast("string"), F.lit('":'), F.coalesce("start_offset", F.lit(-2)).cast("string"))
    entries = F.transform(F.array_sort(F.collect_list(F.struct("partition", entry.alias("entry")))), lambda x: x["entry"])
    text = F.concat(F.lit('{"'), "topic", F.lit('":{'), F.array_join("entries", ","), F.lit("}}"))
    return positions.groupBy(*by).agg(entries.alias("entries")).select(*by, text.alias("starting_offsets"))


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Write ``key`` and ``value`` columns to a topic; the broker assigns partitions and offsets."""
    (
        messages.select("key", "value", F.lit(topic).alias("topic"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .save()
    )
