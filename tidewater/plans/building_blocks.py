"""Each building block of the jobs, run on its own over the whole tables.

These show one step at a time what the ingest, consume and publish jobs are
made of (projection, explode, flatten, filters, key and header functions,
decoders and encoders, nesting and merging), so a step can be inspected or
checked without running the job around it. Each takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import envelope as E
from tidewater.operators.decode import decode_by_schema_id, decode_fixed, distinct_messages
from tidewater.operators.encode import encode_column
from tidewater.operators.nest import merge_types, nest_orders
from tidewater.operators.routing import (
    ORDER_FIELDS, accepted_filter, dead_letter_filter, envelope_project as project_envelope,
    ingest_transform, record_flatten as flatten_record, records_explode as explode_records,
)
from tidewater.plans import common as C
from tidewater.plans.consume import MESSAGE_COLUMNS, decode_mixed
from tidewater.session import work_dir
from tidewater.sources.zones import ZONE_COLUMNS, write_split_zones

POSITION = ["topic", "partition", "offset"]


def _fixed_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    reg = C.registry(spark, sf_dir)
    projected = project_envelope(C.order_log(spark, sf_dir))
    return decode_fixed(projected, "avro_value", reg.node(C.ORDERS_V2_ID), "records")


def envelope_project(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Key text, log position, timestamp and the value without its header; the value itself is dropped."""
    return project_envelope(C.order_log(spark, sf_dir)).withColumn("key", E.key_decode("key"))


def decode_permissive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stripped value decoded with the fixed orders schema; undecodable bytes give a null array."""
    return _fixed_records(spark, sf_dir).select(*POSITION, "records")


def records_explode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per order of each message; a null or empty array gives one row with a null record."""
    return explode_records(_fixed_records(spark, sf_dir).select(*POSITION, "records"), "records")


def record_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The order's fields lifted beside the envelope; products stay nested."""
    exploded = explode_records(_fixed_records(spark, sf_dir), "records")
    return flatten_record(exploded, ORDER_FIELDS).withColumn("key", E.key_decode("key")).select(*ZONE_COLUMNS)


def _flat(spark: SparkSession, sf_dir: str) -> DataFrame:
    return record_flatten(spark, sf_dir)


def accepted_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows that have an ``order_id``: the raw zone's rows."""
    return accepted_filter(_flat(spark, sf_dir))


def dead_letter_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exact complement of the accepted rows: the dead-letter zone's rows."""
    return dead_letter_filter(_flat(spark, sf_dir))


def raw_zone_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the accepted rows to an unpartitioned Parquet raw zone and read it back."""
    path = f"{work_dir(spark, 'raw_zone_append')}/raw"
    accepted_rows(spark, sf_dir).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def dlq_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the dead-letter rows, with their stripped bytes and log position, and read them back."""
    path = f"{work_dir(spark, 'dlq_append')}/dlq"
    dead_letter_rows(spark, sf_dir).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def console_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Print the batch's dead-letter rows, then its accepted rows, while writing both zones; returns both zones."""
    root = work_dir(spark, "console_preview")
    reg = C.registry(spark, sf_dir)
    zoned = ingest_transform(C.order_log(spark, sf_dir).hint("rebalance"), reg.node(C.ORDERS_V2_ID))
    write_split_zones(zoned, f"{root}/raw", f"{root}/dlq", preview=True)
    return spark.read.parquet(f"{root}/raw").withColumn("zone", F.lit("raw")).unionByName(
        spark.read.parquet(f"{root}/dlq").withColumn("zone", F.lit("dlq"))
    )


def key_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every message key read as UTF-8 text."""
    return C.order_log(spark, sf_dir).select(*POSITION, E.key_decode("key").alias("key"))


def key_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Message keys built from a prefix and an id, as UTF-8 bytes, for every customer and product."""
    customers = spark.read.parquet(C.table(sf_dir, "shop_customers")).select(
        F.lit("customer").alias("record_type"), F.col("customer_id").alias("record_id"),
        E.key_encode("customer", "customer_id").alias("key"),
    )
    products = spark.read.parquet(C.table(sf_dir, "shop_products")).select(
        F.lit("product").alias("record_type"), F.col("product_id").alias("record_id"),
        E.key_encode("product", "product_id").alias("key"),
    )
    return customers.unionByName(products)


def header_strip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every value without its first five bytes, unread."""
    return C.order_log(spark, sf_dir).select(*POSITION, E.header_strip("value").alias("avro_value"))


def header_add(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Framed values rebuilt from their schema id and stripped body; ``same`` says the bytes match."""
    log = C.order_log(spark, sf_dir).where(E.header_ok("value"))
    rebuilt = E.header_add(E.header_schema_id("value"), E.header_strip("value"))
    return log.select(*POSITION, "value", rebuilt.alias("rebuilt")).withColumn("same", F.col("value") == F.col("rebuilt"))


def _nested(spark: SparkSession, sf_dir: str) -> DataFrame:
    return nest_orders(spark.read.parquet(C.table(sf_dir, "shop_orders")), spark.read.parquet(C.table(sf_dir, "order_products")))


def orders_nest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flat orders and their lines nested into one order per row, with the schema rule each breaks."""
    return _nested(spark, sf_dir)


def _encoded(spark: SparkSession, sf_dir: str) -> DataFrame:
    reg = C.registry(spark, sf_dir)
    good = _nested(spark, sf_dir).where(F.col("quarantine").isNull())
    payload = good.select(
        "order_id", F.array(F.struct("order_id", "customer", "description", "price", "products")).alias("orders")
    )
    return encode_column(payload, "orders", reg.node(C.ORDERS_V2_ID), "body").select("order_id", "body")


def encode_bare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders that fit the schema encoded as bare one-order arrays (no header)."""
    return _encoded(spark, sf_dir)


def encode_framed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders that fit the schema encoded and framed with the subject's latest registry id."""
    reg = C.registry(spark, sf_dir)
    sid = reg.latest("shop.orders-value").schema_id
    return _encoded(spark, sf_dir).select("order_id", E.header_add(sid, F.col("body")).alias("value"))


def _by_id(spark: SparkSession, sf_dir: str, reader_id: int, writer_id: int | None = None) -> DataFrame:
    reg = C.registry(spark, sf_dir)
    log = C.order_log(spark, sf_dir)
    if writer_id is not None:
        log = log.where(E.header_schema_id("value") == writer_id)
    messages = distinct_messages(log, *MESSAGE_COLUMNS)
    return decode_by_schema_id(messages.select(*MESSAGE_COLUMNS), "value", reg, reg.node(reader_id), "records")


def decode_by_schema_id_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every order message decoded with the writer schema its header names, into the v2 shape."""
    return _by_id(spark, sf_dir, C.ORDERS_V2_ID).select(*POSITION, "schema_id", "error", "records")


def evolve_backward(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages written with the older orders schema read with the newer one: added fields take their default."""
    rows = _by_id(spark, sf_dir, C.ORDERS_V2_ID, writer_id=C.ORDERS_V1_ID)
    return rows.where(F.col("error").isNull()).select(*POSITION, "records")


def evolve_forward(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages written with the newer orders schema read with the older one: unknown fields are dropped."""
    rows = _by_id(spark, sf_dir, C.ORDERS_V1_ID, writer_id=C.ORDERS_V2_ID)
    return rows.where(F.col("error").isNull()).select(*POSITION, "records")


def decode_skip_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every undecodable message of both logs with its error code."""
    reg = C.registry(spark, sf_dir)
    orders = _by_id(spark, sf_dir, C.ORDERS_V2_ID).select(*POSITION, "error")
    mixed = decode_mixed(C.mixed_log(spark, sf_dir), reg).select(*POSITION, "error")
    return orders.unionByName(mixed).where(F.col("error").isNotNull())


def types_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers and products in one keyed feed, each row's record in its own union member."""
    customers = spark.read.parquet(C.table(sf_dir, "shop_customers")).select(
        F.concat(F.lit("customer"), F.col("customer_id").cast("string")).alias("key"),
        F.struct(F.col("customer_id").cast("int").alias("customer_id"), "customer_name", "customer_email", "customer_address").alias("customer"),
    )
    products = spark.read.parquet(C.table(sf_dir, "shop_products")).select(
        F.concat(F.lit("product"), F.col("product_id").cast("string")).alias("key"),
        F.struct(F.col("product_id").cast("int").alias("product_id"), "product_name", "product_price").alias("product"),
    )
    return merge_types(customers, products, "customer", "product")


def union_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer and product rows encoded under the composed union schema and framed with its id."""
    from tidewater.plans.publish import mixed_messages

    messages, _ = mixed_messages(spark, sf_dir)
    return messages.select("record_type", "record_id", F.col("key_text").alias("key"), "value")


def union_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed topic decoded into typed customer and product records (undecodable messages left out)."""
    reg = C.registry(spark, sf_dir)
    return decode_mixed(C.mixed_log(spark, sf_dir), reg).where(F.col("record_type").isNotNull()).drop("timestamp")
