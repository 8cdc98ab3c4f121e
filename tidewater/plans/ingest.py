"""Ingest jobs: order topics -> raw zone and dead-letter zone.

The fixed ingest reads every message body with one schema (orders v2), not
looking at the registry header, explodes the order array and routes each row
by whether it has an ``order_id``. The batch replay and the stream share the
transform in :mod:`tidewater.operators.routing`, so both write the same zones.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import envelope as E
from tidewater.operators.decode import decode_fixed, distinct_messages
from tidewater.operators.routing import DLQ, ORDER_FIELDS, RAW, ZONE_COLUMNS, ingest_transform
from tidewater.plans import common as C
from tidewater.plans.consume import MESSAGE_COLUMNS, decode_orders
from tidewater.session import concurrent_writers, work_dir
from tidewater.sources.batches import batch_folders, offset_ranges, read_batches, write_batch
from tidewater.sources.compaction import compact, live_files, read_files
from tidewater.sources.files import list_dirs
from tidewater.sources.log import ENVELOPE_COLUMNS, read_log_stream
from tidewater.sources.zones import read_zones, write_split_zones, write_zones, zone_scan as scan_zone
from tidewater.streaming.ingest import last_stored, print_zones, run_stream_ingest


def batch_ingest(spark: SparkSession, log: DataFrame, registry_path: str, zones_root: str, schema_id: int = C.ORDERS_V2_ID) -> DataFrame:
    """Replay a log once as a bounded batch into a zone-partitioned root; returns the stored zones."""
    reg = C.load_registry(spark, registry_path)
    zoned = ingest_transform(log, reg.node(schema_id))
    write_zones(zoned, zones_root)
    return read_zones(spark, zones_root)


def order_batch_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the order topics once and write the raw zone and the dead-letter zone."""
    root = work_dir(spark, "order_batch_ingest")
    return batch_ingest(spark, C.order_log(spark, sf_dir), C.table(sf_dir, "registry_schemas"), f"{root}/zones")


def order_stream_ingest(spark: SparkSession, sf_dir: str, root: str | None = None, files_per_batch: int = 256, preview: int = 20) -> DataFrame:
    """Stream the order topics from the earliest offset into the two zones; returns both zones.

    The zones and the stream's checkpoint lie under ``root`` (a new folder by
    default), where a later run goes on. A micro-batch takes at most
    ``files_per_batch`` files, so a long backlog is stored in steps. Each run then
    prints the first ``preview`` new dead letters and new orders.
    """
    root = root or work_dir(spark, "order_stream_ingest")
    zones = f"{root}/zones"
    before = last_stored(spark, zones)
    log = read_log_stream(spark, C.table(sf_dir, "order_log"), max_files_per_trigger=files_per_batch)
    run_stream_ingest(spark, log, C.registry(spark, sf_dir).node(C.ORDERS_V2_ID), zones, f"{root}/checkpoint")
    if preview:
        print_zones(spark, zones, before, preview)
    return read_zones(spark, zones)


def zone_scan(spark: SparkSession, sf_dir: str, zone: str = RAW) -> DataFrame:
    """Ingest the order log as a batch, then read one zone back from storage."""
    root = work_dir(spark, "zone_scan")
    batch_ingest(spark, C.order_log(spark, sf_dir), C.table(sf_dir, "registry_schemas"), f"{root}/zones")
    return scan_zone(spark, f"{root}/zones", zone)


def zone_summary(zoned: DataFrame) -> DataFrame:
    """Messages, rows and revenue (whole cents) per zone; revenue leaves out NaN, infinite and larger than bigint prices."""
    cents = F.when(
        (F.col("zone") == RAW) & C.finite("price"), F.round(F.col("price") * 100, 0).try_cast("bigint")
    )
    agg = zoned.groupBy("zone").agg(
        F.count_distinct("topic", "partition", "offset").alias("n_messages"),
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(cents), F.lit(0)).cast("bigint").alias("revenue_cents"),
    )
    zones = zoned.sparkSession.createDataFrame([(RAW,), (DLQ,)], "zone string")
    return zones.join(agg, "zone", "left").select(
        "zone",
        F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("revenue_cents", F.lit(0)).cast("bigint").alias("revenue_cents"),
    )


def ingest_zone_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many messages, orders and how much revenue reached the raw zone, and how many were dead-lettered."""
    reg = C.registry(spark, sf_dir)
    zoned = ingest_transform(C.order_log(spark, sf_dir), reg.node(C.ORDERS_V2_ID), fields=["order_id", "price"])
    return zone_summary(zoned.select("zone", "topic", "partition", "offset", "price"))


def append_raw_dates(spark: SparkSession, log: DataFrame, reg, path: str) -> None:
    """Append the accepted orders of a log to a raw zone partitioned by the UTC date of the message timestamp."""
    zoned = ingest_transform(log, reg.node(C.ORDERS_V2_ID))
    raw = zoned.where(F.col("zone") == RAW).select(C.utc_date("timestamp").alias("event_date"), *ZONE_COLUMNS)
    with concurrent_writers(spark, 16):
        raw.write.mode("append").partitionBy("event_date").parquet(path)


def partitioned_raw_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the raw zone partitioned by the UTC date of the message timestamp."""
    root = work_dir(spark, "partitioned_raw_zone")
    append_raw_dates(spark, C.order_log(spark, sf_dir), C.registry(spark, sf_dir), f"{root}/raw")
    return spark.read.parquet(f"{root}/raw").select("event_date", *ZONE_COLUMNS)


def raw_zone_compaction(spark: SparkSession, sf_dir: str, target_bytes: int = 128 << 20, batches: int = 6) -> DataFrame:
    """Ingest the log into a date-partitioned raw zone in ``batches`` runs, then rewrite its small files into large ones.

    Returns rows, orders and the number of files before and after for each date,
    as readers of the zone see them.
    """
    zone = f"{work_dir(spark, 'raw_zone_compaction')}/raw"
    log, reg = C.order_log(spark, sf_dir), C.registry(spark, sf_dir)
    for n in range(batches):
        append_raw_dates(spark, log.where(F.pmod(F.floor(F.col("offset") / 500), F.lit(batches)) == n), reg, zone)
    before = live_files(spark, zone)
    compact(spark, zone, target_bytes)
    after = live_files(spark, zone)
    count = lambda names: Counter(day for day, _ in names.values())
    old, new = count(before), count(after)
    numbers = spark.createDataFrame([(day, old[day], new[day]) for day in old], "day string, n_files_before long, n_files_after long")
    rows = read_files(spark, zone, after).groupBy("event_date").agg(F.count("*").alias("n_rows"), F.count_distinct("order_id").alias("n_orders"))
    return rows.join(numbers, rows["event_date"] == F.col("day").cast("date")).select("event_date", "n_rows", "n_orders", "n_files_before", "n_files_after")


def read_raw_date(spark: SparkSession, raw_root: str, day: str) -> DataFrame:
    """Rows of one event date from a date-partitioned raw zone; the filter prunes other folders."""
    return spark.read.parquet(raw_root).where(F.col("event_date") == F.lit(day).cast("date"))


def ingest_restart_resume(spark: SparkSession, sf_dir: str, split: str = "2026-03-05 00:00:00") -> DataFrame:
    """Ingest the log in two runs of one stream, restarting from its checkpoint in between.

    The log is delivered in two parts (messages before ``split`` UTC, then the
    rest) into the stream's input folder. The second run reads only the new
    files; a third run with no new input writes nothing.
    """
    root = work_dir(spark, "ingest_restart_resume")
    inbox, zones, ckpt = f"{root}/inbox", f"{root}/zones", f"{root}/checkpoint"
    schema = C.registry(spark, sf_dir).node(C.ORDERS_V2_ID)
    log = C.order_log(spark, sf_dir)
    at = C.utc_instant(split)
    first = log.where(F.col("timestamp") < at)
    rest = log.where(F.col("timestamp") >= at)
    first.write.mode("append").parquet(inbox)
    run_stream_ingest(spark, read_log_stream(spark, inbox), schema, zones, ckpt)
    rest.write.mode("append").parquet(inbox)
    run_stream_ingest(spark, read_log_stream(spark, inbox), schema, zones, ckpt)
    batches = run_stream_ingest(spark, read_log_stream(spark, inbox), schema, zones, ckpt)
    if batches:
        raise RuntimeError(f"a restart with no new input ran {batches} batches")
    return read_zones(spark, zones)


def ingest_retry_duplicates(spark: SparkSession, sf_dir: str, split: str = "2026-03-05 00:00:00") -> DataFrame:
    """What at-least-once delivery leaves when a batch fails between its two zone writes and is retried.

    The log is processed as two batches with the per-batch handler that writes
    the raw zone and then the dead-letter zone to separate paths. The second
    batch fails after its raw write and is retried, so its raw rows are stored
    twice. Returns the stored rows of both zones with ``copies``, the number
    of times each stored row occurs. The messages are dealt out evenly before they
    are decoded, so that a larger log gives more tasks and not larger ones.
    """
    root = work_dir(spark, "ingest_retry_duplicates")
    raw_path, dlq_path = f"{root}/raw", f"{root}/dlq"
    schema = C.registry(spark, sf_dir).node(C.ORDERS_V2_ID)
    log = C.order_log(spark, sf_dir)
    at = C.utc_instant(split)
    batches = [log.where(part).hint("rebalance") for part in (F.col("timestamp") < at, F.col("timestamp") >= at)]
    write_split_zones(ingest_transform(batches[0], schema), raw_path, dlq_path)
    second = ingest_transform(batches[1], schema)
    try:
        write_split_zones(second, raw_path, dlq_path, fail_after_raw=True)
    except RuntimeError:
        write_split_zones(second, raw_path, dlq_path)
    stored = spark.read.parquet(raw_path).withColumn("zone", F.lit(RAW)).unionByName(
        spark.read.parquet(dlq_path).withColumn("zone", F.lit(DLQ))
    )
    return stored.groupBy("zone", *ZONE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


# ------------------------------------------------------------ registry-checked ingest

VALIDATED_COLUMNS = [
    "zone", "topic", "partition", "offset", "key", "timestamp", "schema_id", "error", "value",
    "order_index", "order_id", "customer", "description", "price", "products",
]


def validated_rows(messages: DataFrame, reg) -> DataFrame:
    """Messages -> zone rows decoded by header id into v2 shape, errors and full bytes kept."""
    decoded = decode_orders(messages, reg, reg.node(C.ORDERS_V2_ID), keep_value=True)
    rows = decoded.select(
        "topic", "partition", "offset", E.key_decode("key").alias("key"), "timestamp", "schema_id", "error", "value",
        F.posexplode_outer("records").alias("order_index", "record"),
    ).select(
        "topic", "partition", "offset", "key", "timestamp", "schema_id", "error", "value", "order_index",
        *[F.col(f"record.{f}").alias(f) for f in ORDER_FIELDS],
    )
    zone = F.when(F.col("order_id").isNotNull(), F.lit(RAW)).otherwise(F.lit(DLQ))
    return rows.withColumn("zone", zone).select(*VALIDATED_COLUMNS)


def validated_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest checking each header against the registry; failures go to the DLQ with a reason and the original bytes."""
    root = work_dir(spark, "validated_ingest")
    reg = C.registry(spark, sf_dir)
    messages = distinct_messages(C.order_log(spark, sf_dir), *MESSAGE_COLUMNS)
    with concurrent_writers(spark, 2):
        validated_rows(messages, reg).write.mode("append").partitionBy("zone").parquet(f"{root}/zones")
    return spark.read.parquet(f"{root}/zones").select(*VALIDATED_COLUMNS)


def replay_dead_letters(dlq: DataFrame, reg, bare_schema=None) -> DataFrame:
    """Re-decode dead-lettered messages with the current registry; returns zone rows with ``replay``.

    Each message is decoded again by its header id. With ``bare_schema``,
    messages that still have no usable header (a producer that skipped the
    framing) are tried as one bare datum of that schema that must use every
    byte. ``replay`` is 'header' or 'bare' for rows that now decode, null for
    rows that stay dead-lettered.
    """
    messages = dlq.select(*MESSAGE_COLUMNS).distinct()
    again = validated_rows(messages, reg)
    if bare_schema is None:
        return again.withColumn("replay", F.when(F.col("zone") == RAW, F.lit("header")))
    headerless = again.where((F.col("zone") == DLQ) & F.col("error").isin(E.BAD_MAGIC, E.TOO_SHORT))
    keep = again.join(headerless.select("topic", "partition", "offset"), ["topic", "partition", "offset"], "left_anti")
    bare = decode_fixed(
        headerless.select("topic", "partition", "offset", "key", "timestamp", "schema_id", "error", "value"),
        "value", bare_schema, "records", exact=True,
    )
    bare_rows = bare.select(
        "topic", "partition", "offset", "key", "timestamp", "schema_id", "error", "value",
        F.posexplode_outer("records").alias("order_index", "record"),
    ).select(
        "topic", "partition", "offset", "key", "timestamp", "schema_id", "error", "value", "order_index",
        *[F.col(f"record.{f}").alias(f) for f in ORDER_FIELDS],
    )
    moved = F.col("order_id").isNotNull()
    bare_rows = bare_rows.withColumn("zone", F.when(moved, F.lit(RAW)).otherwise(F.lit(DLQ))).withColumn(
        "error", F.when(moved, F.lit(None).cast("string")).otherwise(F.col("error"))
    ).withColumn("replay", F.when(moved, F.lit("bare")))
    return keep.withColumn("replay", F.when(F.col("zone") == RAW, F.lit("header"))).unionByName(
        bare_rows.select(*VALIDATED_COLUMNS, "replay")
    )


def current_zones(spark: SparkSession, root: str) -> DataFrame:
    """The zones under ``root`` as they are after its replays: moved messages are orders and no dead letters."""
    zones = spark.read.parquet(f"{root}/zones").select(*VALIDATED_COLUMNS)
    moved = read_batches(spark, f"{root}/replays")
    if moved is None:
        return zones
    moved = moved.where(F.col("zone") == RAW).select(*VALIDATED_COLUMNS)
    pos = ["topic", "partition", "offset"]
    left = zones.where(F.col("zone") == DLQ).join(moved.select(*pos).distinct(), pos, "left_anti").select(*VALIDATED_COLUMNS)
    return zones.where(F.col("zone") == RAW).unionByName(left).unionByName(moved)


def replay_zones(spark: SparkSession, root: str, reg, bare_schema=None) -> DataFrame:
    """Replay the dead letters under ``root`` once and move those that now decode; returns the replayed rows."""
    dlq = current_zones(spark, root).where(F.col("zone") == DLQ)
    batch_id = f"{len(list_dirs(spark, f'{root}/replays')):06d}"
    staged = f"{root}/replayed/{batch_id}"
    replay_dead_letters(dlq, reg, bare_schema).write.parquet(staged)
    out = spark.read.parquet(staged)
    write_batch(out.where(F.col("zone") == RAW), f"{root}/replays", batch_id)
    return out.select(*VALIDATED_COLUMNS, "replay")


def dlq_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest with registry checks, then replay the DLQ and move messages that now decode to the raw zone.

    The replay reads the dead-letter zone back from storage, decodes each
    message again with the registry as it is now, and treats messages with no
    header as bare datums of the subject's latest order schema. Rows that now
    decode count as orders from then on (see ``current_zones``) and are replayed
    no more. Returns every replayed message's rows with ``replay`` ('header',
    'bare' or null).
    """
    root = work_dir(spark, "dlq_replay")
    reg = C.registry(spark, sf_dir)
    messages = distinct_messages(C.order_log(spark, sf_dir), *MESSAGE_COLUMNS)
    validated_rows(messages, reg).write.mode("append").partitionBy("zone").parquet(f"{root}/zones")
    return replay_zones(spark, root, reg, reg.node(reg.latest("shop.orders-value").schema_id))


# ------------------------------------------------------------ idempotent ingest

IDEMPOTENT_KEY = ["topic", "partition", "offset", "order_index"]


def idempotent_merge(spark: SparkSession, root: str, rows: DataFrame, batch_id: str = "0", distinct: bool = False) -> DataFrame:
    """Store a batch of zone rows under ``root`` in place of its earlier attempts; returns all stored rows.

    Each (topic, partition, offset, order_index) is taken once; ``distinct`` says
    that ``rows`` has none twice, which saves a shuffle. Messages that
    another complete batch has stored are left out, judged by their position, so
    overlapping batches double nothing; only batches that can hold one of its
    offsets are read. A rerun of a batch, or a retry after a
    failed or partial write, replaces what the batch stored, and a message that
    was a dead letter may then be an order.
    """
    if batch_folders(spark, root, without=batch_id):
        # Decoded once into a table, whose offsets decide which stored batches are looked at.
        staged = f"{work_dir(spark, 'idempotent_merge')}/batch"
        rows.write.parquet(staged)
        rows = spark.read.parquet(staged)
        ranges = offset_ranges(rows)
        others = read_batches(spark, root, without=batch_id, within=ranges)
        if others is not None:
            low, high = ranges.agg(F.min("low"), F.max("high")).first()
            pos = ["topic", "partition", "offset"]
            rows = rows.join(others.where(F.col("offset").between(low, high)).select(*pos).distinct(), pos, "left_anti").select(*rows.columns)
    write_batch(rows if distinct else rows.dropDuplicates(IDEMPOTENT_KEY), root, batch_id)
    stored = read_batches(spark, root)
    return spark.createDataFrame([], rows.schema) if stored is None else stored.select(*rows.columns)


def idempotent_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest with the fixed decode so that repeated log rows and reruns never duplicate zone rows.

    One message of each position is decoded. Its orders, which repeat the message's
    bytes, are then distinct and needn't be shuffled again.
    """
    root = work_dir(spark, "idempotent_ingest")
    reg = C.registry(spark, sf_dir)
    messages = C.order_log(spark, sf_dir).select(*ENVELOPE_COLUMNS).dropDuplicates(["topic", "partition", "offset"])
    rows = ingest_transform(messages, reg.node(C.ORDERS_V2_ID), with_index=True)
    return idempotent_merge(spark, f"{root}/zones", rows, distinct=True).select(*IDEMPOTENT_COLUMNS)


IDEMPOTENT_COLUMNS = ["zone"] + ZONE_COLUMNS[:6] + ["order_index"] + ZONE_COLUMNS[6:]


def reconcile_zones(log: DataFrame, zones: DataFrame) -> DataFrame:
    """Per topic: log messages, messages found in each zone, in both zones, and in neither.

    Both sides are reduced to narrow per-position rows before the join, so
    the shuffle never carries message bytes.
    """
    pos = ["topic", "partition", "offset"]
    messages = log.select(*pos).distinct().withColumn("in_log", F.lit(True))
    stored = zones.groupBy(*pos).agg(
        F.max(F.col("zone") == RAW).alias("in_raw"), F.max(F.col("zone") == DLQ).alias("in_dlq")
    )
    joined = messages.join(stored, pos, "full_outer")
    raw = F.coalesce("in_raw", F.lit(False))
    dlq = F.coalesce("in_dlq", F.lit(False))
    return joined.groupBy("topic").agg(
        F.count(F.when(F.col("in_log"), 1)).alias("n_messages"),
        F.count(F.when(raw, 1)).alias("raw_messages"),
        F.count(F.when(dlq, 1)).alias("dlq_messages"),
        F.count(F.when(raw & dlq, 1)).alias("in_both_zones"),
        F.count(F.when(F.col("in_log") & ~raw & ~dlq, 1)).alias("missing"),
        F.count(F.when(F.col("in_log").isNull(), 1)).alias("unknown"),
    )


def ingest_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the order log, read the zones back and check that every message landed in exactly one zone."""
    root = work_dir(spark, "ingest_reconciliation")
    log = C.order_log(spark, sf_dir)
    zones = batch_ingest(spark, log, C.table(sf_dir, "registry_schemas"), f"{root}/zones")
    return reconcile_zones(log, zones)


def kafka_stream_ingest(
    spark: SparkSession,
    servers: str,
    topics: list[str],
    registry_path: str,
    zones_root: str,
    checkpoint: str,
    schema_id: int = C.ORDERS_V2_ID,
    max_offsets_per_trigger: int | None = None,
):
    """Start the streaming ingest on Kafka topics (from the earliest offset) into a zone-partitioned root.

    The same transform and exactly-once zone sink as for a log table; the
    broker's partitions give the read parallelism and the checkpoint keeps
    the offsets. Needs the Kafka connector on the classpath.
    """
    from tidewater.sources.kafka import topic_stream
    from tidewater.streaming.ingest import start_stream_ingest

    reg = C.load_registry(spark, registry_path)
    stream = topic_stream(spark, servers, topics, "earliest", max_offsets_per_trigger)
    return start_stream_ingest(stream, reg.node(schema_id), zones_root, checkpoint, available_now=False)


def kafka_batch_ingest(spark: SparkSession, servers: str, topics: list[str], registry_path: str, zones_root: str) -> DataFrame:
    """Replay Kafka topics from the earliest to the latest offset once into the two zones."""
    from tidewater.sources.kafka import topic_batch

    return batch_ingest(spark, topic_batch(spark, servers, topics), registry_path, zones_root)


def daily_ingest_summary(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day and topic: messages, accepted orders and their revenue, dead letters, and active accounts.

    Applies the ingest's zone rule to each log position once, decoding only
    ``order_id`` and ``price``. Accounts are message keys counted with a
    HyperLogLog sketch (relative error about ``rsd``), which merges map-side.
    Messages are counted apart, as a distinct count beside it would need a sketch
    for each message.
    """
    reg = C.registry(spark, sf_dir)
    log = C.order_log(spark, sf_dir)
    rows = ingest_transform(log, reg.node(C.ORDERS_V2_ID), with_index=True, fields=["order_id", "price"])
    zoned = rows.distinct()
    raw = F.col("zone") == RAW
    price = F.col("price")
    messages = log.groupBy(C.utc_date("timestamp").alias("sent"), F.col("topic").alias("sent_to")).agg(
        F.count_distinct("partition", "offset").alias("n_messages")
    )
    found = zoned.groupBy(C.utc_date("timestamp").alias("day"), "topic").agg(
        F.count(F.when(raw, F.lit(1))).alias("raw_orders"),
        F.coalesce(F.sum(F.when(raw & C.finite("price"), price)), F.lit(0.0)).alias("revenue"),
        F.count(F.when(F.col("zone") == DLQ, F.lit(1))).alias("dlq_messages"),
        F.approx_count_distinct("key", rsd).alias("approx_accounts"),
    )
    return found.join(messages, F.col("day").eqNullSafe(F.col("sent")) & F.col("topic").eqNullSafe(F.col("sent_to"))).select(
        "day", "topic", "n_messages", "raw_orders", "revenue", "dlq_messages", "approx_accounts"
    )
