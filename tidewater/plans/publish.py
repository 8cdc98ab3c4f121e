"""Publish jobs: flat tables -> Avro messages appended to a log table.

Orders are nested with their lines, checked against the schema (rows that
break it are quarantined with a reason, or fail the job for the bare
producer), encoded in one Arrow pass, framed with the registry id by a native
expression, given a partition from the key's CRC-32 and numbered per
partition. The encoded messages are staged once and then appended to
the log, reported on and returned, so nothing is encoded twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import envelope as E
from tidewater.operators.avro_schema import Node
from tidewater.operators.decode import decode_by_schema_id
from tidewater.operators.encode import encode_column
from tidewater.operators.nest import merge_types, nest_orders
from tidewater.plans import common as C
from tidewater.session import work_dir
from tidewater.sources.kafka import write_topic
from tidewater.sources.log_sink import append_log, assign_offsets, delivery_report, key_partition, log_end_offsets
from tidewater.sources.registry import Registry, subject_name

# Subjects the published schemas are looked up under: orders by topic naming,
# the customer-or-product union by record naming.
ORDER_SUBJECT = subject_name("shop.orders")
MIXED_SUBJECT = subject_name("shop.mixed", "demo.AllTypes")
INT_MIN, INT_MAX = -(1 << 31), (1 << 31) - 1


class SchemaViolation(ValueError):
    """Input rows break the schema of a producer that does not quarantine."""


def _order_payload(nested: DataFrame) -> DataFrame:
    order = F.struct("order_id", "customer", "description", "price", "products")
    return nested.select(
        "order_id", "account_key", "created_at", F.array(order).alias("payload"),
        F.size("products").alias("n_products"), "quarantine",
    )


def encode_orders(nested: DataFrame, schema: Node, topic: str, n_partitions: int, schema_id: int | None, on_error: str = "raise") -> DataFrame:
    """Nested orders -> envelope rows (``value`` framed when ``schema_id`` is given) with partition, no offsets yet.

    ``quarantine`` and ``source`` (the order as a struct) are carried along.
    """
    encoded = encode_column(_order_payload(nested), "payload", schema, "body", on_error=on_error)
    value = E.header_add(schema_id, F.col("body")) if schema_id is not None else F.col("body")
    key = F.encode("account_key", "UTF-8")
    return encoded.select(
        F.lit(topic).alias("topic"),
        key_partition(key, n_partitions).alias("partition"),
        key.alias("key"),
        value.alias("value"),
        F.col("created_at").alias("timestamp"),
        F.lit(0).alias("timestampType"),
        "order_id",
        "n_products",
        "quarantine",
        F.col("payload")[0].alias("source"),
    )


def stage(spark: SparkSession, rows: DataFrame, work: str) -> DataFrame:
    """Write rows once as a new Parquet table under ``work`` and read them back (cuts the lineage)."""
    rows.write.mode("errorifexists").parquet(f"{work}/staged")
    return spark.read.parquet(f"{work}/staged")


def publish(spark: SparkSession, staged: DataFrame, log_path: str, order_col: str, work: str) -> DataFrame:
    """Number staged messages after the log's current end and append them to the log; returns them with their offsets.

    Only (topic, partition, ``order_col``) goes through the numbering, and only
    that and the offset are kept as the published record, so the message bytes are
    written to the log and nowhere else.
    """
    where = ["topic", "partition", order_col]
    numbered = assign_offsets(staged.select(*where), order_col, start=log_end_offsets(spark, log_path))
    numbered.write.mode("errorifexists").parquet(f"{work}/published")
    published = staged.join(spark.read.parquet(f"{work}/published"), where)
    append_log(published, log_path)
    return published


def framed_orders(spark: SparkSession, sf_dir: str, work: str, topic: str = "shop.orders.out", n_partitions: int = 6, subject: str = ORDER_SUBJECT):
    """Framed messages of the orders that can be encoded, and the orders quarantined with their reason.

    Nesting, the schema checks and the encoding run in one pass whose result
    is staged under ``work``: rows that break the schema are encoded as null
    and routed to quarantine with their reason (``not_encodable`` for a row
    that passed the checks but still does not fit the schema).
    """
    reg = C.registry(spark, sf_dir)
    entry = reg.latest(subject)
    nested = nest_orders(spark.read.parquet(C.table(sf_dir, "shop_orders")), spark.read.parquet(C.table(sf_dir, "order_products")))
    encoded = encode_orders(nested, reg.node(entry.schema_id), topic, n_partitions, entry.schema_id, on_error="null")
    staged = stage(spark, encoded, work)
    bad = F.col("quarantine").isNotNull() | F.col("value").isNull()
    quarantined = staged.where(bad).select(
        "order_id", F.coalesce("quarantine", F.lit("not_encodable")).alias("reason")
    )
    messages = staged.where(~bad).drop("quarantine", "source")
    return messages, quarantined, staged.where(~bad)


def order_publish_framed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish flat orders as framed v2 order messages to a log table; quarantine orders that break the schema."""
    root = work_dir(spark, "order_publish_framed")
    messages, quarantined, _ = framed_orders(spark, sf_dir, root)
    quarantined.write.mode("append").parquet(f"{root}/quarantine")
    written = publish(spark, messages, f"{root}/log", "order_id", root)
    delivery_report(written).write.mode("append").parquet(f"{root}/delivery_report")
    return written.select("topic", "partition", "offset", "key", "value", "order_id", "n_products")


def bare_orders(spark: SparkSession, sf_dir: str, work: str, topic: str = "shop.orders.bare", n_partitions: int = 6) -> tuple[DataFrame, DataFrame]:
    """Messages of the orders that can be encoded, without a header, and the orders quarantined with their reason."""
    reg = C.registry(spark, sf_dir)
    nested = nest_orders(spark.read.parquet(C.table(sf_dir, "shop_orders")), spark.read.parquet(C.table(sf_dir, "order_products")))
    encoded = encode_orders(nested, reg.node(reg.latest(ORDER_SUBJECT).schema_id), topic, n_partitions, None, on_error="null")
    staged = stage(spark, encoded, work)
    reason = F.coalesce("quarantine", F.when(F.col("value").isNull(), F.lit("not_encodable"))).alias("reason")
    good = staged.where(F.col("quarantine").isNull() & F.col("value").isNotNull())
    return good.drop("quarantine", "source"), staged.select("order_id", reason).where("reason is not null")


def order_publish_bare(spark: SparkSession, sf_dir: str, strict: bool = False, root: str | None = None) -> DataFrame:
    """Publish flat orders as bare Avro order arrays (no header) to the log under ``root``, by default a new folder.

    Orders that break the schema are quarantined with the reason. With ``strict``
    any such order fails the job, which then appends nothing.
    """
    root = root or work_dir(spark, "order_publish_bare")
    run = work_dir(spark, "order_publish_bare_run")
    messages, quarantined = bare_orders(spark, sf_dir, run)
    if strict:
        bad = quarantined.groupBy("reason").count().collect()
        if bad:
            detail = ", ".join(f"{r['reason']}: {r['count']}" for r in bad)
            raise SchemaViolation(f"orders break the schema, nothing was published ({detail})")
    quarantined.write.mode("append").parquet(f"{root}/quarantine")
    written = publish(spark, messages, f"{root}/log", "order_id", run)
    return written.select("topic", "partition", "offset", "key", "value", "order_id")


def publish_orders_to_topic(spark: SparkSession, tables_dir: str, servers: str, topic: str, framed: bool = True) -> DataFrame:
    """Publish flat orders, framed or bare, to a Kafka topic; returns the quarantined orders with their reason.

    The broker assigns partitions by key, and offsets. Needs the Kafka connector.
    """
    make = framed_orders if framed else bare_orders
    messages, quarantined, *_ = make(spark, tables_dir, work_dir(spark, "publish_orders_to_topic"), topic)
    write_topic(messages, servers, topic)
    return quarantined


def shop_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shop's customers and products as one keyed feed, with the reason a row can't be published if any.

    ``member`` has the record, under the name of its place in the union.
    """

    def checked(name: str, id_col: str, fields: list[str], kind: str, rank: int) -> DataFrame:
        in_range = F.col(id_col).between(INT_MIN, INT_MAX)
        reason = F.when(~in_range, F.lit("id_out_of_range"))
        for f in fields:
            reason = reason.when(F.col(f).isNull(), F.lit(f"null_{f}"))
        record = F.struct(F.col(id_col).try_cast("int").alias(id_col), *[F.col(f) for f in fields])
        return spark.read.parquet(C.table(sf_dir, name)).select(
            F.lit(kind).alias("record_type"),
            F.col(id_col).alias("record_id"),
            F.concat(F.lit(kind), F.col(id_col).cast("string")).alias("key"),
            record_order(F.lit(rank), F.col(id_col)).alias("_order"),
            reason.alias("quarantine"),
            record.alias(kind),
        )

    c = checked("shop_customers", "customer_id", ["customer_name", "customer_email", "customer_address"], "customer", 0)
    p = checked("shop_products", "product_id", ["product_name", "product_price"], "product", 1)
    return merge_types(c, p, "customer", "product")


def record_order(rank: Column, record_id: Column) -> Column:
    """A number that orders customers (rank 0) and products (1), each by id."""
    return rank.cast("bigint") * F.lit(1 << 33) + record_id - F.lit(INT_MIN)


def encode_records(records: DataFrame, reg: Registry, topic: str, n_partitions: int, subject: str = MIXED_SUBJECT) -> DataFrame:
    """Rows with a ``member`` of the customer-or-product union -> envelope rows of framed messages, no offsets yet."""
    entry = reg.latest(subject)
    wrapper = reg.node(entry.schema_id)
    payload = records.withColumn("payload", F.struct(F.col("member").alias(wrapper.fields[0].name)))
    encoded = encode_column(payload, "payload", wrapper, "body")
    return encoded.select(*record_envelope(topic, n_partitions), E.header_add(entry.schema_id, F.col("body")).alias("value"))


def record_envelope(topic: str, n_partitions: int) -> list[Column]:
    """The columns of a record's message besides its value."""
    key_bytes = F.encode("key", "UTF-8")
    return [
        F.lit(topic).alias("topic"), key_partition(key_bytes, n_partitions).alias("partition"), key_bytes.alias("key"), F.col("key").alias("key_text"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"), F.col("record_type"), F.col("record_id"), F.col("_order"),
    ]


def mixed_messages(spark: SparkSession, sf_dir: str, topic: str = "shop.mixed.out", n_partitions: int = 3):
    """Customer and product rows as framed union messages, and the rows quarantined."""
    feed = shop_records(spark, sf_dir)
    quarantined = feed.where(F.col("quarantine").isNotNull()).select("record_type", "record_id", F.col("quarantine").alias("reason"))
    return encode_records(feed.where(F.col("quarantine").isNull()), C.registry(spark, sf_dir), topic, n_partitions), quarantined


def mixed_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge customers and products into one union-encoded keyed feed appended to a log table."""
    root = work_dir(spark, "mixed_publish")
    messages, quarantined = mixed_messages(spark, sf_dir)
    quarantined.write.mode("append").parquet(f"{root}/quarantine")
    written = publish(spark, stage(spark, messages, root), f"{root}/log", "_order", root)
    return written.select(
        "topic", "partition", "offset", F.col("key_text").alias("key"), "value", "record_type", "record_id"
    )


def publish_delivery_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Topic partitions the framed order publish reached, offsets written and orders quarantined."""
    root = work_dir(spark, "publish_delivery_report")
    messages, quarantined, _ = framed_orders(spark, sf_dir, root)
    written = publish(spark, messages, f"{root}/log", "order_id", root)
    n_quarantined = quarantined.agg(F.count(F.lit(1))).scalar()
    return delivery_report(written).select(
        "topic", "partition", "n_messages", "min_offset", "max_offset", n_quarantined.alias("n_quarantined")
    )


def _bitwise(value: Column, field: str) -> Column:
    """The value with prices as text, which tells 0.0 from -0.0 and has one NaN."""
    if field == "price":
        return value.cast("string")
    if field == "products":
        return F.transform(value, lambda p: p.withField("price", p["price"].cast("string")))
    return value


def roundtrip_differences(messages: DataFrame, reg: Registry, reader: Node) -> DataFrame:
    """Decode published messages by their header id and name the first field that differs from the source."""
    decoded = decode_by_schema_id(messages, "value", reg, reader, "records")
    got = F.col("records")[0]
    src = F.col("source")
    first_diff = F.when(F.col("error").isNotNull() | (F.size("records") != 1), F.lit("message"))
    for field in ["order_id", "customer", "description", "price", "products"]:
        first_diff = first_diff.when(~_bitwise(got[field], field).eqNullSafe(_bitwise(src[field], field)), F.lit(field))
    return decoded.select("order_id", first_diff.alias("field")).where(F.col("field").isNotNull())


def publish_roundtrip_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders whose published message decodes to something other than the source row (none when correct)."""
    reg = C.registry(spark, sf_dir)
    _, _, staged = framed_orders(spark, sf_dir, work_dir(spark, "publish_roundtrip_check"))
    published = staged.select("order_id", "value", "source")
    return roundtrip_differences(published, reg, reg.node(C.ORDERS_V2_ID))


def publish_input_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every order or line that cannot be encoded or has no partner, one row per problem."""
    orders = spark.read.parquet(C.table(sf_dir, "shop_orders"))
    lines = spark.read.parquet(C.table(sf_dir, "order_products"))
    order_problems = orders.select(
        "order_id",
        F.explode(
            F.filter(
                F.array(
                    F.when(F.col("customer").isNull(), F.lit("null_customer")),
                    F.when(F.col("description").isNull(), F.lit("null_description")),
                    F.when(F.col("price").isNull(), F.lit("null_price")),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("problem"),
    ).select(F.lit("order").alias("source"), "order_id", F.lit(None).cast("int").alias("line_no"), "problem")
    line_problems = lines.select(
        "order_id", "line_no",
        F.explode(
            F.filter(
                F.array(
                    F.when(F.col("name").isNull(), F.lit("null_line_name")),
                    F.when(F.col("price").isNull(), F.lit("null_line_price")),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("problem"),
    )
    orphans = lines.join(orders.select("order_id"), "order_id", "left_anti").select(
        "order_id", "line_no", F.lit("orphan_line").alias("problem")
    )
    copies = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    duplicates = copies.select(
        "order_id", "line_no", F.explode(F.sequence(F.lit(2), F.col("n").cast("int"))).alias("_copy")
    ).select("order_id", "line_no", F.lit("duplicate_line").alias("problem"))
    line_rows = line_problems.unionByName(orphans).unionByName(duplicates).select(
        F.lit("line").alias("source"), "order_id", "line_no", "problem"
    )
    return order_problems.unionByName(line_rows)


# Reference SQL (DuckDB, tables registered as views under their names): the problems
# publish_input_check lists, one row per problem.
PUBLISH_INPUT_CHECK_SQL = """
SELECT 'order' AS source, order_id, CAST(NULL AS INTEGER) AS line_no, 'null_customer' AS problem FROM shop_orders WHERE customer IS NULL
UNION ALL SELECT 'order', order_id, NULL, 'null_description' FROM shop_orders WHERE description IS NULL
UNION ALL SELECT 'order', order_id, NULL, 'null_price' FROM shop_orders WHERE price IS NULL
UNION ALL SELECT 'line', order_id, line_no, 'null_line_name' FROM order_products WHERE name IS NULL
UNION ALL SELECT 'line', order_id, line_no, 'null_line_price' FROM order_products WHERE price IS NULL
UNION ALL SELECT 'line', order_id, line_no, 'orphan_line' FROM order_products WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL SELECT 'line', order_id, line_no, 'duplicate_line' FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, line_no, name, price, uuid) AS rn FROM order_products) WHERE rn > 1
"""
