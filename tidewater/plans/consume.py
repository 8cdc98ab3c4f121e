"""Consume jobs: decode messages by the writer schema their header names.

Each distinct log position is one message. The five-byte header is checked
with native expressions (length, magic byte, registered id, an id whose schema
resolves to the reader); the body is decoded with the writer schema resolved
to the reader's shape, so old messages read with a newer reader take field
defaults and new messages read with an older reader drop unknown fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import envelope as E
from tidewater.operators.avro_schema import Node
from tidewater.operators.decode import decode_by_schema_id, distinct_messages
from tidewater.plans import common as C
from tidewater.sources.registry import Registry, load_registry, subject_name

MESSAGE_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]
ORDER_COLUMNS = ["order_id", "customer", "description", "price", "products"]


def decode_orders(
    messages: DataFrame, reg: Registry, reader: Node, keep_value: bool = False, fields: list[str] | None = None
) -> DataFrame:
    """Message rows -> message rows with ``schema_id``, ``error`` and ``records`` (the order array).

    ``fields`` decodes only those order fields, for reports that need few.
    """
    return decode_by_schema_id(
        messages.select(*MESSAGE_COLUMNS), "value", reg, reader, "records", keep_value=keep_value, fields=fields
    )


def order_rows(decoded: DataFrame) -> DataFrame:
    """One row per decoded order with ``order_index`` from 0; an error or empty array gives one row of nulls."""
    exploded = decoded.select(
        "topic",
        "partition",
        "offset",
        E.key_decode("key").alias("key"),
        "timestamp",
        "schema_id",
        "error",
        F.posexplode_outer("records").alias("order_index", "record"),
    )
    present = decoded.schema["records"].dataType.elementType.names
    return exploded.select(
        "topic", "partition", "offset", "key", "timestamp", "schema_id", "error", "order_index",
        *[F.col(f"record.{f}").alias(f) for f in ORDER_COLUMNS if f in present],
    )


CONSUME_COLUMNS = [
    "topic", "partition", "offset", "key", "schema_id", "error", "order_index",
    "order_id", "customer", "description", "price", "products",
]


def consume_orders(
    spark: SparkSession, sf_dir: str, reader_id: int = C.ORDERS_V2_ID, with_timestamp: bool = False,
    fields: list[str] | None = None, only: Column | None = None,
) -> DataFrame:
    """Order rows of the deduplicated log decoded by schema id; ``fields`` narrows the decoded order fields.

    ``only`` is a condition on the log's columns, such as a topic or a time
    range. It is applied before decoding, which later filters cannot pass. With
    ``fields``, repeated log rows are removed after decoding, so that the
    shuffle carries those fields instead of the message bytes.
    """
    reg = C.registry(spark, sf_dir)
    log = C.order_log(spark, sf_dir)
    if only is not None:
        log = log.where(only)
    if fields is None:
        decoded = decode_orders(distinct_messages(log, *MESSAGE_COLUMNS), reg, reg.node(reader_id))
    else:
        decoded = decode_orders(log, reg, reg.node(reader_id), fields=fields).distinct()
    rows = order_rows(decoded)
    cols = [c for c in CONSUME_COLUMNS if c in rows.columns] + (["timestamp"] if with_timestamp else [])
    return rows.select(*cols)


def order_consume_by_schema_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode every order message with its writer schema into the v2 shape; report undecodable ones."""
    return consume_orders(spark, sf_dir, C.ORDERS_V2_ID)


def order_consume_v1_reader(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode every order message with its writer schema into the v1 shape (no product uuid)."""
    return consume_orders(spark, sf_dir, C.ORDERS_V1_ID)


def decoded_orders(spark: SparkSession, sf_dir: str, fields: list[str] | None = None) -> DataFrame:
    """Decoded orders (no error, order_id present) with their message timestamp.

    ``fields`` (order fields, nested with dots, always with ``order_id``)
    decodes only what the caller reads.
    """
    if fields is not None and "order_id" not in fields:
        fields = ["order_id", *fields]
    rows = consume_orders(spark, sf_dir, C.ORDERS_V2_ID, with_timestamp=True, fields=fields)
    return rows.where(F.col("error").isNull() & F.col("order_id").isNotNull())


# ------------------------------------------------------------------ mixed topic

MIXED_COLUMNS = [
    "topic", "partition", "offset", "key", "schema_id", "error", "record_type",
    "customer_id", "customer_name", "customer_email", "customer_address",
    "product_id", "product_name", "product_price",
]


def mixed_reader(reg: Registry) -> tuple[Node, dict[int, Node], dict[int, str]]:
    """The customer-or-product union and how each registered id is read into it.

    The union schema (id 5) is a record wrapping the union, so it is read as
    itself and unwrapped; the bare record schemas (ids 3, 4) are read into
    the union directly.
    """
    union = Node("union", branches=[reg.node(C.CUSTOMER_ID), reg.node(C.PRODUCT_ID)])
    wrapper = reg.node(C.ALL_TYPES_ID)
    wrapped_field = wrapper.fields[0].name
    return union, {C.ALL_TYPES_ID: wrapper}, {C.ALL_TYPES_ID: wrapped_field}


def decode_mixed(messages: DataFrame, reg: Registry, keep_value: bool = False) -> DataFrame:
    """Typed customer and product records of messages, or their error; ``keep_value`` keeps the bytes as well."""
    union, readers, unwrap = mixed_reader(reg)
    decoded = decode_by_schema_id(
        messages.select(*MESSAGE_COLUMNS), "value", reg, union, "member", reader_for_id=readers, unwrap_for_id=unwrap,
        keep_value=keep_value,
    )
    customer = F.col("member.member0")
    product = F.col("member.member1")
    return decoded.select(
        "topic",
        "partition",
        "offset",
        E.key_decode("key").alias("key"),
        "timestamp",
        "schema_id",
        "error",
        F.when(customer.isNotNull(), F.lit("customer")).when(product.isNotNull(), F.lit("product")).alias("record_type"),
        customer["customer_id"].alias("customer_id"),
        customer["customer_name"].alias("customer_name"),
        customer["customer_email"].alias("customer_email"),
        customer["customer_address"].alias("customer_address"),
        product["product_id"].alias("product_id"),
        product["product_name"].alias("product_name"),
        product["product_price"].alias("product_price"),
        *(["value"] if keep_value else []),
    )


def mixed_consume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the customer-or-product topic into typed records; report undecodable messages."""
    reg = C.registry(spark, sf_dir)
    return decode_mixed(C.mixed_log(spark, sf_dir), reg).select(*MIXED_COLUMNS)


# ------------------------------------------------------------------ reports over decoding


def decode_error_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Undecodable messages per topic and error code ('ok' for messages that decode)."""
    reg = C.registry(spark, sf_dir)
    decoded = decode_orders(C.order_log(spark, sf_dir), reg, reg.node(C.ORDERS_V2_ID), fields=["order_id"])
    orders = distinct_messages(decoded, "error", "timestamp")
    mixed = decode_mixed(C.mixed_log(spark, sf_dir), reg)
    both = orders.select("topic", "error", "timestamp").unionByName(mixed.select("topic", "error", "timestamp"))
    return (
        both.groupBy("topic", F.coalesce("error", F.lit("ok")).alias("error"))
        .agg(F.count(F.lit(1)).alias("n_messages"), F.max("timestamp").alias("last_timestamp"))
    )


def trial_counts(log: DataFrame, reg: Registry, reader_id: int) -> DataFrame:
    """Messages per topic, writer schema id and error ('ok' for none) when read with the schema ``reader_id``.

    The order fields are read past and not built, which finds the same errors.
    """
    reader = reg.node(reader_id)
    first = reader.items.fields[0].name
    decoded = decode_orders(log, reg, reader, keep_value=True, fields=[first])
    error = F.coalesce("error", F.lit("ok"))
    # Unsigned, as an id beyond the int range may stand in a header that names no schema.
    written = F.conv(F.hex(F.substring("value", 2, 4)), 16, 10).cast("bigint")
    framed = ~error.isin(E.TOMBSTONE, E.TOO_SHORT, E.BAD_MAGIC)
    messages = decoded.select("topic", "partition", "offset", F.when(framed, written).alias("writer_id"), error.alias("error")).distinct()
    return messages.groupBy("topic", "writer_id", "error").agg(F.count(F.lit(1)).alias("n_messages"))


def reader_schema_trial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read each order topic's whole log with the schemas newly registered for it, before consumers switch to them.

    One row per new schema version, writer schema and error with the number of
    messages, so that those a new reader would lose can be seen beforehand.
    """
    updates = load_registry(spark, C.table(sf_dir, "registry_updates")).rows
    reg = Registry(C.registry(spark, sf_dir).rows + updates)
    suffix = subject_name("")
    tried = [(r.subject.removesuffix(suffix), r.version, r.schema_id) for r in updates if r.subject.endswith(suffix)]
    versions = spark.createDataFrame(tried, "topic string, version int, reader_id bigint")
    log = C.order_log(spark, sf_dir)
    trials = versions.select("topic", "reader_id", F.lit(None).cast("bigint").alias("writer_id"), F.lit("").alias("error"),
                             F.lit(0).cast("bigint").alias("n_messages")).limit(0)
    for reader_id in sorted({sid for _, _, sid in tried}):  # one pass over the log for each new schema
        topics = [topic for topic, _, sid in tried if sid == reader_id]
        counts = trial_counts(log.where(F.col("topic").isin(topics)), reg, reader_id)
        trials = trials.unionByName(counts.withColumn("reader_id", F.lit(reader_id).cast("bigint")))
    return versions.join(trials, ["topic", "reader_id"]).select("topic", "version", "reader_id", "writer_id", "error", "n_messages")


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per product line of each order, ``line_index`` from 0; orders without products give none."""
    present = orders.schema["products"].dataType.elementType.names
    return orders.select(
        "topic", "partition", "offset", "order_index", "order_id", "schema_id",
        F.posexplode("products").alias("line_index", "line"),
    ).select(
        "topic", "partition", "offset", "order_index", "line_index", "order_id", "schema_id",
        *[F.col(f"line.{f}").alias(f) for f in ("name", "price", "uuid") if f in present],
    )


def order_lines_explode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten decoded orders to one row per product line."""
    return order_lines(decoded_orders(spark, sf_dir, fields=["products"])).drop("schema_id")


def _ids_without_field(reg: Registry, record_name: str, field: str) -> list[int]:
    """Registered ids whose schema has a record ``record_name`` lacking ``field``."""
    out = []
    for sid in reg.ids:
        try:
            node = reg.node(sid)
        except Exception:
            continue
        stack, seen = [node], set()
        while stack:
            n = stack.pop()
            if id(n) in seen:
                continue
            seen.add(id(n))
            if n.kind == "record" and n.short_name == record_name and field not in [f.name for f in n.fields]:
                out.append(sid)
                break
            stack.extend([f.type for f in n.fields] + n.branches + ([n.items] if n.items is not None else []))
    return out


def uuid_default_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product lines per writer schema whose uuid is absent (default), null, equal to the default, or a value."""
    reg = C.registry(spark, sf_dir)
    absent = _ids_without_field(reg, "Product", "uuid")
    lines = order_lines(decoded_orders(spark, sf_dir, fields=["products.uuid"]))
    state = (
        F.when(F.col("schema_id").isin(absent or [-1]), F.lit("default"))
        .when(F.col("uuid").isNull(), F.lit("null"))
        .when(F.col("uuid") == 1123, F.lit("equals_default"))
        .otherwise(F.lit("value"))
    )
    return lines.groupBy("schema_id", state.alias("uuid_state")).agg(F.count(F.lit(1)).alias("n_lines"))


def account_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per message key: messages, decoded orders, messages with errors and the time range.

    Aggregated per message before any explode, with map-side partial
    aggregation, so a key holding a large share of the log costs one partial
    row per task.
    """
    reg = C.registry(spark, sf_dir)
    decoded = decode_orders(C.order_log(spark, sf_dir), reg, reg.node(C.ORDERS_V2_ID), fields=["order_id"])
    n_orders = F.when(F.col("error").isNull(), F.coalesce(F.size("records"), F.lit(0))).otherwise(F.lit(0))
    messages = distinct_messages(decoded.withColumn("n_orders", n_orders), "key", "timestamp", "error", "n_orders")
    return messages.groupBy(E.key_decode("key").alias("key")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("n_orders").cast("bigint").alias("n_orders"),
        F.count(F.col("error")).alias("n_errors"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
