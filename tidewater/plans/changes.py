"""Jobs that bring a topic up to date: changed master data, records sent to other topics, old messages in the current schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import envelope as E
from tidewater.operators.decode import distinct_messages
from tidewater.operators.encode import encode_column
from tidewater.plans import common as C
from tidewater.plans.consume import MESSAGE_COLUMNS, decode_mixed, decode_orders
from tidewater.plans.curated import ENTITY_SPECS, entity_events, latest_entities
from tidewater.plans.publish import record_envelope, encode_records, record_order, shop_records
from tidewater.session import work_dir
from tidewater.sources import files
from tidewater.sources.log import ENVELOPE_COLUMNS, read_log
from tidewater.sources.log_sink import append_log, assign_offsets, key_partition
from tidewater.sources.kafka import write_topic


def topic_state(mixed: DataFrame, reg) -> DataFrame:
    """The current records of the customer-or-product topic: record_type, record_id, and each type's record as a struct."""
    decoded = decode_mixed(mixed, reg)
    sides = []
    for kind, (id_col, fields) in ENTITY_SPECS.items():
        latest = latest_entities(entity_events(decoded, kind), kind).where("upsert")
        sides.append(latest.select(F.lit(kind).alias("record_type"), F.col(id_col).cast("bigint").alias("record_id"), F.struct(id_col, *fields).alias(f"topic_{kind}")))
    return sides[0].unionByName(sides[1], allowMissingColumns=True)


def record_changes(shop: DataFrame, topic: DataFrame) -> DataFrame:
    """Shop records that the topic lacks or has otherwise, and topic records that the shop lacks, with ``change``.

    Records are matched by type and id and compared exactly, prices as numbers.
    Quarantined shop rows change nothing.
    """
    joined = shop.join(topic, ["record_type", "record_id"], "full_outer")
    same = F.col("member.member0").eqNullSafe(F.col("topic_customer")) & F.col("member.member1").eqNullSafe(F.col("topic_product"))
    in_topic = F.coalesce("topic_customer.customer_id", "topic_product.product_id").isNotNull()
    change = F.when(F.col("member").isNull(), "delete").when(~in_topic, "insert").when(~same, "update")
    rank = F.when(F.col("record_type") == "customer", 0).otherwise(1)
    return joined.where("quarantine is null").withColumn("change", change).where("change is not null").select(
        "record_type", "record_id", "change", "member", F.concat("record_type", F.col("record_id").cast("string")).alias("key"),
        record_order(rank, F.col("record_id")).alias("_order"))


def master_change_publish(spark: SparkSession, sf_dir: str, root: str | None = None, topic: str = "shop.mixed") -> DataFrame:
    """Publish how the shop's customers and products differ from the mixed topic: changed records, and tombstones for removed ones.

    The topic is the given log and what earlier runs appended under ``root`` (a
    new folder by default), so a second run publishes nothing. Offsets go on
    from the topic's end. Shop rows that break the schema are quarantined there.
    """
    root = root or work_dir(spark, "master_change_publish")
    run = work_dir(spark, "master_change_publish_run")
    reg = C.registry(spark, sf_dir)
    log = C.mixed_log(spark, sf_dir)
    if files.exists(spark, f"{root}/log"):
        log = log.unionByName(read_log(spark, f"{root}/log"))
    log = log.where(F.col("topic") == topic)
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    n_partitions = (log.agg(F.max("partition")).first()[0] or 0) + 1

    shop = shop_records(spark, sf_dir)
    shop.where("quarantine is not null").select("record_type", "record_id", F.col("quarantine").alias("reason")).write.mode("append").parquet(f"{root}/quarantine")
    record_changes(shop, topic_state(log, reg)).write.parquet(f"{run}/changes")
    changes = spark.read.parquet(f"{run}/changes")
    written = encode_records(changes.where("change != 'delete'"), reg, topic, n_partitions)
    removed = changes.where("change = 'delete'").select(*record_envelope(topic, n_partitions), F.lit(None).cast("binary").alias("value"))
    numbered = assign_offsets(written.unionByName(removed), "_order", start=ends)
    numbered.write.parquet(f"{run}/messages")
    messages = spark.read.parquet(f"{run}/messages")
    append_log(messages, f"{root}/log")
    return changes.select("record_type", "record_id", "change").join(messages, ["record_type", "record_id"]).select(
        "record_type", "record_id", "change", F.col("key_text").alias("key"), "value")


def misrouted_records(orders: DataFrame, mixed: DataFrame, reg) -> DataFrame:
    """Customer and product records among the messages of ``orders``, and whether each is to be ``published`` to ``mixed``.

    A record is left out if its id is negative, if ``mixed`` has an event of its
    type and id that is as new, deletes included, or if a newer record of that
    type and id was misrouted too.
    """
    place = ["topic", "partition", "offset"]
    who = ["record_type", "record_id"]
    record_id = F.coalesce("customer_id", "product_id")
    found = decode_mixed(orders, reg, keep_value=True).where("record_type is not null").select(
        *place, "record_type", record_id.alias("record_id"), F.concat("record_type", record_id.cast("string")).alias("key"), "value", "timestamp"
    ).distinct()
    decoded = decode_mixed(mixed, reg)
    events = [entity_events(decoded, kind).select(F.lit(kind).alias("record_type"), F.col(id_col).alias("record_id"), "timestamp")
              for kind, (id_col, _) in ENTITY_SPECS.items()]
    known = events[0].unionByName(events[1]).groupBy(*who).agg(F.max("timestamp").alias("known"))
    # The newest record of each id is looked up by its place in the log, so an id sent often makes no hot group.
    newest = found.groupBy(*who).agg(F.max(F.struct("timestamp", *place)).alias("last")).join(known, who, "left")
    wanted = newest.where("record_id >= 0 and (known is null or known < last.timestamp)").select("last.*").select(*place, F.lit(True).alias("wanted"))
    return found.join(wanted, place, "left").withColumn("published", F.coalesce("wanted", F.lit(False))).drop("wanted")


def misrouted_record_rescue(spark: SparkSession, sf_dir: str, root: str | None = None, topic: str = "shop.mixed") -> DataFrame:
    """Publish customer and product records that were sent to the order topics to the mixed topic, unless it holds newer data.

    The topic is the given log and what earlier runs appended under ``root`` (a
    new folder by default), so a second run publishes nothing. Returns every
    misrouted record with its place in the order log.
    """
    root = root or work_dir(spark, "misrouted_record_rescue")
    run = work_dir(spark, "misrouted_record_rescue_run")
    mixed = C.mixed_log(spark, sf_dir)
    if files.exists(spark, f"{root}/log"):
        mixed = mixed.unionByName(read_log(spark, f"{root}/log"))
    misrouted_records(C.order_log(spark, sf_dir), mixed, C.registry(spark, sf_dir)).write.parquet(f"{run}/records")
    records = spark.read.parquet(f"{run}/records")

    ends = mixed.where(F.col("topic") == topic).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    n_partitions = (mixed.where(F.col("topic") == topic).agg(F.max("partition")).first()[0] or 0) + 1
    rank = F.when(F.col("record_type") == "customer", 0).otherwise(1)
    key = F.col("key").cast("binary")
    messages = records.where("published").select(
        F.lit(topic).alias("topic"), key_partition(key, n_partitions).alias("partition"), key.alias("key"), "value", "timestamp",
        F.lit(0).alias("timestampType"), record_order(rank, F.col("record_id")).alias("_order"))
    assign_offsets(messages, "_order", start=ends).write.parquet(f"{run}/messages")
    append_log(spark.read.parquet(f"{run}/messages"), f"{root}/log")
    return records


def upgraded_messages(log: DataFrame, reg, schema_id: int = C.ORDERS_V2_ID) -> tuple[DataFrame, DataFrame]:
    """The messages of order topics framed anew with one schema, and those that can't be read with their error and bytes.

    Tombstones are copied. The new messages have no offset yet; ``source_offset``
    is the old one.
    """
    node = reg.node(schema_id)
    decoded = decode_orders(distinct_messages(log, *MESSAGE_COLUMNS), reg, node, keep_value=True)
    kept = decoded.where(F.col("error").isNull() | (F.col("error") == E.TOMBSTONE))
    # A tombstone has no orders to encode; its value stays null.
    orders = F.coalesce("records", F.array().cast(kept.schema["records"].dataType))
    encoded = encode_column(kept.withColumn("records", orders), "records", node, "body")
    value = F.when(F.col("error").isNull(), E.header_add(schema_id, F.col("body")))
    messages = encoded.select(F.concat("topic", F.lit(".v2")).alias("topic"), "partition", F.col("offset").alias("source_offset"),
                              "key", value.alias("value"), "timestamp", F.lit(0).alias("timestampType"))
    return messages, decoded.where(F.col("error").isNotNull() & (F.col("error") != E.TOMBSTONE)).select(*MESSAGE_COLUMNS, "error")


def orders_topic_upgrade(spark: SparkSession, sf_dir: str, root: str | None = None, servers: str | None = None) -> DataFrame:
    """Rewrite the order topics with every readable message in the current schema, so that fixed readers lose none.

    The new topics, named like the old with ``.v2``, are a log table under
    ``root`` (a new folder by default); with ``servers`` they are written to that
    broker too, which needs the Kafka connector. Unreadable messages are
    quarantined. Returns every new message with its old offset.
    """
    root = root or work_dir(spark, "orders_topic_upgrade")
    messages, unreadable = upgraded_messages(C.order_log(spark, sf_dir), C.registry(spark, sf_dir))
    unreadable.write.mode("append").parquet(f"{root}/quarantine")
    staged = f"{work_dir(spark, 'orders_topic_upgrade_run')}/messages"
    messages.write.parquet(staged)
    where = ["topic", "partition", "source_offset"]
    rows = spark.read.parquet(staged)
    offsets = assign_offsets(rows.select(*where), "source_offset")
    offsets.write.parquet(f"{root}/offsets")
    new = rows.join(spark.read.parquet(f"{root}/offsets"), where)
    append_log(new, f"{root}/log")
    if servers is not None:
        for (name,) in rows.select("topic").distinct().collect():
            write_topic(new.where(F.col("topic") == name), servers, name)
    return new.select("topic", "partition", "offset", "key", "value", "timestamp", "source_offset")
