"""Log inspection jobs: topics, partitions, offsets, keys, sizes and schema ids.

None of these decodes a payload; they read envelope columns and the
five-byte header with native expressions. Each computes its per-row fields
first and deduplicates log positions on those few columns, so the shuffle
never carries message bytes unless the job compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import envelope as E
from tidewater.plans import common as C
from tidewater.session import work_dir
from tidewater.sources.log import ENVELOPE_COLUMNS, topic_replay as replay
from tidewater.sources.log import topic_stream_scan as stream_scan
from tidewater.sources.registry import registry_frame

POSITION = ["topic", "partition", "offset"]


def positions(log: DataFrame, *fields) -> DataFrame:
    """Distinct log positions with per-row ``fields`` (columns or named expressions)."""
    return log.select(*POSITION, *fields).distinct()


def topic_stream_scan(spark: SparkSession, sf_dir: str, topic: str = "shop.orders") -> DataFrame:
    """Stream one topic from its earliest offset into a Parquet sink; returns what the stream wrote."""
    root = work_dir(spark, "topic_stream_scan")
    query = (
        stream_scan(spark, C.table(sf_dir, "order_log"), topic)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoint")
        .option("path", f"{root}/out")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/out").select(*ENVELOPE_COLUMNS)


def topic_replay(spark: SparkSession, sf_dir: str, topic: str = "shop.orders", end_offset: int | None = None) -> DataFrame:
    """A topic's undecoded messages from the beginning up to an optional per-partition bound."""
    return replay(C.order_log(spark, sf_dir), topic, end_offset)


def header_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five-byte header of every message: length, magic byte, schema id and whether it is usable.

    The header fields are computed before the dedup, so the shuffle carries a
    few small columns instead of the message bytes.
    """
    fields = C.both_logs(spark, sf_dir).select(
        "topic",
        "partition",
        "offset",
        E.value_length("value").alias("value_length"),
        E.header_magic("value").alias("magic"),
        E.header_schema_id("value").alias("schema_id"),
        E.header_ok("value").alias("header_ok"),
    )
    return fields.distinct()


def topic_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Topics with messages in the logs, with partition and message counts."""
    per_partition = positions(C.both_logs(spark, sf_dir)).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_partition.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_partitions"), F.sum("n").cast("bigint").alias("n_messages")
    )


def subject_versions(reg: DataFrame) -> DataFrame:
    """Registry rows with ``is_latest`` and ``n_versions`` per subject (the registry is small)."""
    w = Window.partitionBy("subject")
    return reg.select(
        "schema_id", "subject", "version", "schema_json",
        (F.col("version") == F.max("version").over(w)).alias("is_latest"),
        F.count(F.lit(1)).over(w).alias("n_versions"),
    )


def subject_latest_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each subject's latest version with its schema id and text."""
    rows = subject_versions(registry_frame(spark, C.table(sf_dir, "registry_schemas")))
    return rows.where("is_latest").select("subject", "version", "schema_id", "schema_json", "n_versions")


def schema_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registered subjects and versions, the latest per subject, and log messages per header id."""
    counts = (
        positions(C.both_logs(spark, sf_dir), E.framed_schema_id("value").alias("schema_id"))
        .where(F.col("schema_id").isNotNull())
        .groupBy("schema_id")
        .agg(F.count(F.lit(1)).alias("n_messages"))
    )
    reg = subject_versions(registry_frame(spark, C.table(sf_dir, "registry_schemas")))
    return reg.join(counts, "schema_id", "full_outer").select(
        "schema_id", "subject", "version", "is_latest", F.coalesce("n_messages", F.lit(0)).alias("n_messages")
    )


def latest_commits(offsets: DataFrame) -> DataFrame:
    """Each group's current position per topic partition: the latest commit (ties: larger offset).

    Rewinds are honoured: a later commit to a lower offset is the position.
    """
    latest = offsets.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("committed_at", "committed_offset", "metadata")).alias("c")
    )
    return latest.select("group_id", "topic", "partition", "c.committed_offset", "c.metadata")


def consumer_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each group's committed position trails the end of each partition of its topics."""
    offsets = spark.read.parquet(C.table(sf_dir, "reader_offsets"))
    ends = C.both_logs(spark, sf_dir).groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset")
    )
    group_topics = offsets.select("group_id", "topic").distinct()
    pairs = group_topics.join(ends, "topic")
    return (
        pairs.join(latest_commits(offsets), ["group_id", "topic", "partition"], "left")
        .select(
            "group_id", "topic", "partition", "end_offset", "committed_offset",
            (F.col("end_offset") - F.coalesce("committed_offset", F.lit(0))).alias("lag"),
        )
    )


def key_message_counts(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` keys with the most messages, their share of all messages and their bytes.

    The per-key aggregate combines map-side, so a key holding a third of the
    log costs one partial row per task; the top-k is a per-partition heap
    merged once; the total is a scalar subquery.
    """
    msgs = positions(C.order_log(spark, sf_dir), "key", F.coalesce(F.length("value"), F.lit(0)).alias("n_bytes"))
    per_key = msgs.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum("n_bytes").cast("bigint").alias("total_bytes")
    )
    total = msgs.agg(F.count(F.lit(1))).scalar()
    top = per_key.orderBy(F.desc("n_messages"), F.asc_nulls_last("key")).limit(k)
    return top.select("key", "n_messages", (F.col("n_messages") / total).alias("share"), "total_bytes")


def partition_offset_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Offset gaps and repeated rows per log partition."""
    log = C.both_logs(spark, sf_dir)
    return (
        log.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("offset").alias("n_offsets"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
        )
        .withColumn("n_missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_offsets"))
        .withColumn("n_repeated", F.col("n_rows") - F.col("n_offsets"))
    )


def log_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log positions the export wrote more than once, with the number of copies."""
    return (
        C.order_log(spark, sf_dir).groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    )


def retry_duplicates(msgs: DataFrame) -> DataFrame:
    """Every message that repeats an earlier (topic, partition, key, value), with the group's first offset.

    The first offset per group is a keyed minimum with map-side partial
    aggregation, so one message re-sent a huge number of times costs one
    partial row per task. Only groups with repeats are joined back, on a
    null-safe key (null keys are equal), and adaptive execution splits a
    skewed join partition.
    """
    group = ["topic", "partition", "key", "value"]
    firsts = (
        msgs.groupBy(*group)
        .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
        .select(*[F.col(c).alias(f"g_{c}") for c in group], "first_offset")
    )
    cond = [msgs[c].eqNullSafe(firsts[f"g_{c}"]) for c in group]
    return (
        msgs.join(firsts, cond)
        .where(F.col("offset") > F.col("first_offset"))
        .select(*POSITION, "first_offset")
    )


def producer_retry_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages sent again after a producer retry: same key and value later in the same partition.

    Values are compared by their SHA-256, so the shuffles carry 32 bytes for each.
    """
    log = C.order_log(spark, sf_dir).where(F.col("value").isNotNull())
    return retry_duplicates(positions(log, "key", F.unhex(F.sha2("value", 256)).alias("value")))


def late_messages(msgs: DataFrame, threshold_seconds: int = 3600, block_size: int = 1_000_000) -> DataFrame:
    """Messages whose timestamp trails the partition's earlier high-water mark by more than a threshold.

    The running maximum is computed in offset blocks so that no task holds a
    whole partition: the maximum of all earlier blocks (a small per-block
    table) is combined with the running maximum inside the message's block.
    """
    blocked = msgs.withColumn("block", F.floor(F.col("offset") / F.lit(block_size)))
    block_max = blocked.groupBy("topic", "partition", "block").agg(F.max("timestamp").alias("block_max"))
    earlier = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("topic", "partition", "block", F.max("block_max").over(earlier).alias("before_block"))
    inside = Window.partitionBy("topic", "partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    running = blocked.withColumn("in_block", F.max("timestamp").over(inside))
    joined = running.join(prefix, ["topic", "partition", "block"], "left")
    hw = F.greatest("in_block", "before_block")
    lateness_us = F.unix_micros(hw) - F.unix_micros(F.col("timestamp"))
    return (
        joined.withColumn("high_water", hw)
        .where(lateness_us > F.lit(threshold_seconds * 1_000_000))
        .select(
            *POSITION, "timestamp", "high_water",
            F.floor(lateness_us / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"),
        )
    )


def late_message_report(spark: SparkSession, sf_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Messages more than an hour behind messages appended before them in the same partition."""
    return late_messages(positions(C.both_logs(spark, sf_dir), "timestamp"), threshold_seconds)


def message_size_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Message sizes per topic and header schema id."""
    msgs = positions(
        C.both_logs(spark, sf_dir).where(F.col("value").isNotNull()),
        E.framed_schema_id("value").alias("schema_id"),
        F.length("value").alias("n_bytes"),
    )
    return msgs.groupBy("topic", "schema_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("n_bytes").alias("min_bytes"),
        F.max("n_bytes").alias("max_bytes"),
        F.sum("n_bytes").cast("bigint").alias("total_bytes"),
        (F.sum("n_bytes") / F.count(F.lit(1))).alias("avg_bytes"),
    )


def bad_key_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages whose key is missing, not valid UTF-8, or has white space at either end."""
    msgs = positions(
        C.both_logs(spark, sf_dir), E.key_problem("key").alias("problem"), F.hex("key").alias("key_hex")
    )
    return msgs.where(F.col("problem").isNotNull()).select(*POSITION, "problem", "key_hex")


def schema_version_mix_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages per UTC day, topic and header schema id, with each id's share of the day's topic."""
    msgs = positions(
        C.both_logs(spark, sf_dir),
        C.utc_date("timestamp").alias("day"),
        E.framed_schema_id("value").alias("schema_id"),
    )
    counts = msgs.groupBy("day", "topic", "schema_id").agg(F.count(F.lit(1)).alias("n_messages"))
    day_topic = Window.partitionBy("day", "topic")
    return counts.withColumn("share", F.col("n_messages") / F.sum("n_messages").over(day_topic))


def distinct_accounts_approx(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null keys per topic and UTC day (HyperLogLog++, mergeable map-side)."""
    log = C.order_log(spark, sf_dir)
    return log.groupBy("topic", C.utc_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("key", rsd).alias("approx_keys")
    )


def key_partition_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keys whose messages sit in more than one partition of a topic.

    A key partitioner pins each key to one partition, which per-key ordering
    and co-partitioned joins rely on; a spread key shows a producer that
    partitions differently. Counted per (topic, key, partition) first, so a
    hot key costs one partial row per partition and task.
    """
    msgs = positions(C.both_logs(spark, sf_dir).where(F.col("key").isNotNull()), "key")
    per_partition = msgs.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_partition.groupBy("topic", "key")
        .agg(
            F.count(F.lit(1)).alias("n_partitions"),
            F.sum("n").cast("bigint").alias("n_messages"),
            F.min("partition").alias("min_partition"),
            F.max("partition").alias("max_partition"),
        )
        .where(F.col("n_partitions") > 1)
    )


def compact(msgs: DataFrame) -> DataFrame:
    """Latest message per (topic, key) by (timestamp, partition, offset); tombstoned keys dropped."""
    latest = (
        msgs.where(F.col("key").isNotNull())
        .groupBy("topic", "key")
        .agg(F.max(F.struct("timestamp", "partition", "offset", "value")).alias("m"))
    )
    return latest.where(F.col("m.value").isNotNull()).select(
        "topic", "key", F.col("m.partition").alias("partition"), F.col("m.offset").alias("offset"),
        F.col("m.timestamp").alias("timestamp"), F.col("m.value").alias("value"),
    )


def topic_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each topic compacted to the latest value per key, as a compacted topic keeps it."""
    return compact(positions(C.both_logs(spark, sf_dir), "key", "timestamp", "value"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables (registered as views under their names)
# that state what the jobs above return; tests compare each job with its SQL.

_BOTH_LOGS = "(SELECT * FROM order_log UNION ALL SELECT * FROM mixed_log)"
_HEADER_ID = "TRY_CAST('0x' || substr(hex(value), 3, 8) AS BIGINT)"
_FRAMED_ID = (
    f"CASE WHEN octet_length(value) > 5 AND substr(hex(value), 1, 2) = '00' AND {_HEADER_ID} <= 2147483647 "
    f"THEN CAST({_HEADER_ID} AS INTEGER) END"
)

HEADER_PARSE_SQL = f"""
SELECT DISTINCT topic, "partition", "offset",
  CAST(octet_length(value) AS INTEGER) AS value_length,
  CASE WHEN octet_length(value) >= 1 THEN TRY_CAST('0x' || substr(hex(value), 1, 2) AS INTEGER) END AS magic,
  CASE WHEN octet_length(value) >= 5 AND {_HEADER_ID} <= 2147483647 THEN CAST({_HEADER_ID} AS INTEGER) END AS schema_id,
  COALESCE(octet_length(value) > 5 AND substr(hex(value), 1, 2) = '00' AND {_HEADER_ID} <= 2147483647, false) AS header_ok
FROM {_BOTH_LOGS}
"""

TOPIC_LIST_SQL = f"""
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM {_BOTH_LOGS})
SELECT topic, count(DISTINCT "partition") AS n_partitions, count(*) AS n_messages FROM p GROUP BY topic
"""

SUBJECT_LATEST_VERSION_SQL = """
SELECT subject, version, schema_id, schema_json, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY version DESC) AS rn,
         count(*) OVER (PARTITION BY subject) AS n_versions
  FROM registry_schemas) WHERE rn = 1
"""

SCHEMA_USAGE_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", {_FRAMED_ID} AS sid FROM {_BOTH_LOGS}),
c AS (SELECT sid AS schema_id, count(*) AS n FROM m WHERE sid IS NOT NULL GROUP BY sid),
r AS (SELECT schema_id, subject, version, version = max(version) OVER (PARTITION BY subject) AS is_latest FROM registry_schemas)
SELECT r.schema_id, subject, version, is_latest, coalesce(c.n, 0) AS n_messages FROM r LEFT JOIN c USING (schema_id)
UNION ALL
SELECT schema_id, NULL, NULL, NULL, n FROM c WHERE schema_id NOT IN (SELECT schema_id FROM registry_schemas)
"""

CONSUMER_LAG_SQL = f"""
WITH ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM {_BOTH_LOGS} GROUP BY ALL),
gt AS (SELECT DISTINCT group_id, topic FROM reader_offsets),
lc AS (SELECT group_id, topic, "partition", committed_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, committed_offset DESC) AS rn FROM reader_offsets) WHERE rn = 1)
SELECT gt.group_id, e.topic, e."partition", e.end_offset, lc.committed_offset,
       e.end_offset - coalesce(lc.committed_offset, 0) AS lag
FROM gt JOIN ends e ON gt.topic = e.topic
LEFT JOIN lc ON lc.group_id = gt.group_id AND lc.topic = e.topic AND lc."partition" = e."partition"
"""

KEY_MESSAGE_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key, coalesce(octet_length(value), 0) AS n_bytes FROM order_log),
k AS (SELECT key, count(*) AS n_messages, sum(n_bytes) AS total_bytes FROM m GROUP BY key)
SELECT key, n_messages, n_messages / (SELECT count(*) FROM m) AS share, CAST(total_bytes AS BIGINT) AS total_bytes
FROM k ORDER BY n_messages DESC, key ASC NULLS LAST LIMIT 20
"""

PARTITION_OFFSET_AUDIT_SQL = f"""
SELECT topic, "partition", count(*) AS n_rows, count(DISTINCT "offset") AS n_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing,
       count(*) - count(DISTINCT "offset") AS n_repeated
FROM {_BOTH_LOGS} GROUP BY topic, "partition"
"""

LOG_EXACT_DUPLICATES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM order_log GROUP BY ALL HAVING count(*) > 1
"""

PRODUCER_RETRY_DUPLICATES_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM order_log WHERE value IS NOT NULL),
g AS (SELECT *, min("offset") OVER (PARTITION BY topic, "partition", key, value) AS first_offset FROM m)
SELECT topic, "partition", "offset", first_offset FROM g WHERE "offset" > first_offset
"""

LATE_MESSAGE_REPORT_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM {_BOTH_LOGS}),
h AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water FROM m)
SELECT topic, "partition", "offset", "timestamp", high_water,
       CAST(floor((epoch_us(high_water) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lateness_seconds
FROM h WHERE epoch_us(high_water) - epoch_us("timestamp") > 3600000000
"""

MESSAGE_SIZE_STATS_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", {_FRAMED_ID} AS schema_id,
                  CAST(octet_length(value) AS BIGINT) AS n FROM {_BOTH_LOGS} WHERE value IS NOT NULL)
SELECT topic, schema_id, count(*) AS n_messages, CAST(min(n) AS INTEGER) AS min_bytes,
       CAST(max(n) AS INTEGER) AS max_bytes, CAST(sum(n) AS BIGINT) AS total_bytes, sum(n) / count(*) AS avg_bytes
FROM m GROUP BY topic, schema_id
"""

SCHEMA_VERSION_MIX_BY_DAY_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", CAST(timezone('UTC', "timestamp") AS DATE) AS day,
                  {_FRAMED_ID} AS schema_id FROM {_BOTH_LOGS}),
c AS (SELECT day, topic, schema_id, count(*) AS n_messages FROM m GROUP BY ALL)
SELECT day, topic, schema_id, n_messages, n_messages / sum(n_messages) OVER (PARTITION BY day, topic) AS share FROM c
"""

TOPIC_COMPACTION_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key, "timestamp", value FROM {_BOTH_LOGS} WHERE key IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn FROM m)
SELECT topic, key, "partition", "offset", "timestamp", value FROM r WHERE rn = 1 AND value IS NOT NULL
"""

TOPIC_REPLAY_SQL = """
SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM order_log WHERE topic = 'shop.orders'
"""

KEY_PARTITION_SPREAD_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key FROM {_BOTH_LOGS} WHERE key IS NOT NULL)
SELECT topic, key, count(DISTINCT "partition") AS n_partitions, count(*) AS n_messages,
       min("partition") AS min_partition, max("partition") AS max_partition
FROM m GROUP BY topic, key HAVING count(DISTINCT "partition") > 1
"""
