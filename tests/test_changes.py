"""Publishing of changed master data, and the rewrite of order topics."""

import struct

from pyspark.sql import functions as F

from frames import spark_rows
from tidewater.plans import changes, common, consume, curated


def test_changes_make_the_topic_equal_to_the_shop(spark, sf001, tmp_path):
    root = str(tmp_path / "mixed")
    first = changes.master_change_publish(spark, sf001, root)
    kinds = {r["change"]: r["n"] for r in first.groupBy("change").agg(F.count("*").alias("n")).collect()}
    assert {"insert", "update"} <= set(kinds) <= {"insert", "update", "delete"} and first.where("(change = 'delete') != (value is null)").count() == 0
    assert changes.master_change_publish(spark, sf001, root).count() == 0

    log = common.mixed_log(spark, sf001).unionByName(spark.read.parquet(f"{root}/log"))
    assert log.groupBy("topic", "partition", "offset").agg(F.count_distinct("value").alias("n")).where("n > 1").count() == 0
    decoded = consume.decode_mixed(log, common.registry(spark, sf001))
    quarantined = spark.read.parquet(f"{root}/quarantine").distinct()
    for kind, (id_col, fields) in curated.ENTITY_SPECS.items():
        skipped = quarantined.where(F.col("record_type") == kind).select(F.col("record_id").alias(id_col))
        now = curated.latest_entities(curated.entity_events(decoded, kind), kind).where("upsert").select(F.col(id_col).cast("bigint"), *fields)
        shop = spark.read.parquet(f"{sf001}/shop_{kind}s.parquet").select(id_col, *fields)
        assert spark_rows(now.join(skipped, id_col, "left_anti")) == spark_rows(shop.join(skipped, id_col, "left_anti"))


def test_records_are_compared_exactly(spark):
    # made-up records: NaN prices are equal, 0.0 is -0.0, and accents in another Unicode form differ
    shape = "record_type string, record_id bigint, quarantine string, member struct<member0: struct<customer_id: int, name: string>, member1: struct<product_id: int, price: double>>"
    shop = spark.createDataFrame([
        ("product", 1, None, (None, (1, float("nan")))), ("product", 2, None, (None, (2, 0.0))), ("product", 3, None, (None, (3, 1.0))),
        ("customer", 1, None, ((1, "\u00e9"), None)), ("customer", 2, "null_name", ((2, None), None)), ("customer", 3, None, ((3, "a"), None))], shape)
    topic = spark.createDataFrame([
        ("product", 1, None, (1, float("nan"))), ("product", 2, None, (2, -0.0)), ("product", 4, None, (4, 1.0)),
        ("customer", 1, (1, "e\u0301"), None), ("customer", 2, (2, "b"), None)],
        "record_type string, record_id bigint, topic_customer struct<customer_id: int, name: string>, topic_product struct<product_id: int, price: double>")
    found = {r["key"]: r["change"] for r in changes.record_changes(shop, topic).collect()}
    assert found == {"product3": "insert", "product4": "delete", "customer1": "update", "customer3": "insert"}


def test_upgraded_topics_hold_the_same_orders(spark, sf001, tmp_path):
    new = changes.orders_topic_upgrade(spark, sf001, str(tmp_path))
    reg = common.registry(spark, sf001)
    fields = ["key", "timestamp", "error", "order_index", *consume.ORDER_COLUMNS]

    def orders(log, position):
        decoded = consume.decode_orders(log, reg, reg.node(common.ORDERS_V2_ID))
        return consume.order_rows(decoded).join(position, ["topic", "partition", "offset"]).select("old_topic", "partition", "source_offset", *fields)

    old = common.order_log(spark, sf001).distinct()
    here = old.select("topic", "partition", "offset", F.col("topic").alias("old_topic"), F.col("offset").alias("source_offset"))
    there = new.select("topic", "partition", "offset", F.regexp_replace("topic", r"\.v2$", "").alias("old_topic"), "source_offset")
    assert spark_rows(orders(spark.read.parquet(str(tmp_path / "log")), there)) == spark_rows(orders(old, here).where("error is null or error = 'tombstone'"))
    bad = spark.read.parquet(str(tmp_path / "quarantine"))
    assert bad.count() + new.count() == old.select("topic", "partition", "offset").distinct().count()

    rows = new.collect()
    places = {}
    for r in sorted(rows, key=lambda r: (r["topic"], r["partition"], r["source_offset"])):
        assert r["offset"] == places.get((r["topic"], r["partition"]), 0)
        places[r["topic"], r["partition"]] = r["offset"] + 1
        assert r["value"] is None or bytes(r["value"][:5]) == struct.pack(">bi", 0, 2)


def test_misrouted_records_are_published_once_and_only_when_newest(spark, sf001, tmp_path):
    root = str(tmp_path / "mixed")
    reg = common.registry(spark, sf001)
    rows = changes.misrouted_record_rescue(spark, sf001, root).collect()
    assert {r["record_type"] for r in rows} == {"customer", "product"} and any(r["published"] for r in rows)

    # The same decision by plain loops over all events.
    mixed = consume.decode_mixed(common.mixed_log(spark, sf001), reg)
    seen = {}
    for kind, (id_col, _) in curated.ENTITY_SPECS.items():
        for e in curated.entity_events(mixed, kind).select(id_col, "timestamp").collect():
            seen.setdefault((kind, e[0]), []).append(e["timestamp"])
    for r in rows:
        who = (r["record_type"], r["record_id"])
        at = (r["timestamp"], r["topic"], r["partition"], r["offset"])
        newer = [o for o in rows if (o["record_type"], o["record_id"]) == who and (o["timestamp"], o["topic"], o["partition"], o["offset"]) > at]
        outdated = newer or any(t >= r["timestamp"] for t in seen.get(who, []))
        assert r["published"] == (r["record_id"] >= 0 and not outdated), r
        assert r["key"] == f"{who[0]}{who[1]}"

    log = spark.read.parquet(f"{root}/log")
    assert sorted(bytes(r["value"]) for r in log.collect()) == sorted(bytes(r["value"]) for r in rows if r["published"])
    both = common.mixed_log(spark, sf001).unionByName(log)
    assert both.groupBy("topic", "partition", "offset").agg(F.count_distinct("value").alias("n")).where("n > 1").count() == 0
    assert changes.misrouted_record_rescue(spark, sf001, root).where("published").count() == 0
