"""Message logs as tables, read as a batch or as a stream.

A *log table* is a Parquet table with the Kafka source's envelope columns:
``key, value, topic, partition, offset, timestamp, timestampType``. It stands in
for a topic wherever a broker is not at hand, and it is what the publish jobs
append to. A path may name a folder of Parquet files or a single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources import files

ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def read_log(spark: SparkSession, path: str, topics: list[str] | None = None) -> DataFrame:
    """A log table as a batch; ``topics`` filters on the topic column (pushed to the scan)."""
    df = spark.read.schema(ENVELOPE).parquet(path)
    if topics:
        df = df.where(F.col("topic").isin(topics))
    return df


def read_log_stream(
    spark: SparkSession,
    path: str,
    topics: list[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A log table as a stream: files already present first, then files added later.

    The stream's position is the set of files it has read, kept in the query's
    checkpoint, so a restart reads only new files.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if files.is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        df = reader.option("pathGlobFilter", name).parquet(parent)
    else:
        df = reader.parquet(path)
    if topics:
        df = df.where(F.col("topic").isin(topics))
    return df


def topic_stream_scan(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Stream one topic from its earliest position as undecoded envelope rows."""
    return read_log_stream(spark, path).where(F.col("topic") == F.lit(topic)).select(*ENVELOPE_COLUMNS)


def topic_replay(log: DataFrame, topic: str, end_offset: int | None = None) -> DataFrame:
    """A topic's undecoded messages from the beginning up to ``end_offset`` (exclusive, per partition).

    Repeated identical rows come back once.
    """
    df = log.where(F.col("topic") == F.lit(topic))
    if end_offset is not None:
        df = df.where(F.col("offset") < F.lit(end_offset))
    return df.select("key", "value", "partition", "offset", "timestamp").distinct()
