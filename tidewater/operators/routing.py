"""The ingest transform: envelope projection, fixed decode, explode, flatten and zone routing.

The same DataFrame -> DataFrame functions serve the batch replay and the
stream, so both write identical zones. A row goes to the raw zone when its
required field (``order_id`` for orders) is not null, otherwise to the
dead-letter zone; corrupt bytes, a null value and a valid empty array each give
one dead-letter row whose payload fields are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import envelope as E
from tidewater.operators.avro_schema import Node
from tidewater.operators.decode import decode_fixed

RAW = "raw"
DLQ = "dlq"

# Zone columns in the order the raw zone and the dead-letter zone store them.
ZONE_COLUMNS = [
    "key",
    "partition",
    "offset",
    "topic",
    "timestamp",
    "avro_value",
    "order_id",
    "customer",
    "description",
    "price",
    "products",
]
ORDER_FIELDS = ["order_id", "customer", "description", "price", "products"]


def envelope_project(log: DataFrame) -> DataFrame:
    """Key, log position, timestamp and the value without its header; the original value is dropped.

    The key stays binary here; :func:`ingest_transform` decodes it as UTF-8
    text after the explode, keeping bytes that are not valid UTF-8 as they are.
    """
    return log.select(
        "key", "partition", "offset", "topic", "timestamp", E.header_strip("value").alias("avro_value")
    )


def records_explode(df: DataFrame, array_col: str = "records", with_index: bool = False) -> DataFrame:
    """One row per array element; a null or empty array gives one row with a null record."""
    others = [c for c in df.columns if c != array_col]
    if with_index:
        return df.select(*others, F.posexplode_outer(array_col).alias("order_index", "record"))
    return df.select(*others, F.explode_outer(array_col).alias("record"))


def record_flatten(df: DataFrame, fields: list[str], record_col: str = "record") -> DataFrame:
    """Lift the record's fields beside the other columns; nested arrays stay nested."""
    others = [c for c in df.columns if c != record_col]
    return df.select(*others, *[F.col(f"{record_col}.{f}").alias(f) for f in fields])


def with_zone(df: DataFrame, required: str = "order_id") -> DataFrame:
    return df.withColumn("zone", F.when(F.col(required).isNotNull(), F.lit(RAW)).otherwise(F.lit(DLQ)))


def accepted_filter(df: DataFrame, required: str = "order_id") -> DataFrame:
    return df.where(F.col(required).isNotNull())


def dead_letter_filter(df: DataFrame, required: str = "order_id") -> DataFrame:
    return df.where(F.col(required).isNull())


def ingest_transform(
    log: DataFrame, schema: Node, with_index: bool = False, fields: list[str] | None = None, keep_payload: bool = True
) -> DataFrame:
    """Envelope rows -> zone rows: ``zone`` plus the eleven zone columns.

    Decodes every value with ``schema`` after dropping the five header bytes
    unread (the header is not checked against any registry). With
    ``with_index`` the order's position in its message array is kept as
    ``order_index`` (null on dead-letter rows). ``fields`` (which must include
    the required ``order_id``) keeps only those order fields: the decoder
    skips the rest, and the rows carry the zone, the log position and them.
    Every order row of a message repeats the message's bytes in
    ``avro_value``; ``keep_payload=False`` leaves it null on raw rows (the
    dead-letter rows keep it, since it is all they have), which keeps the
    bytes in flight from growing with the orders per message.
    """
    order_fields = ORDER_FIELDS if fields is None else [f for f in ORDER_FIELDS if f in fields]
    if "order_id" not in order_fields:
        raise ValueError("the zone rule needs order_id")
    projected = envelope_project(log)
    decoded = decode_fixed(projected, "avro_value", schema, "records", fields=fields)
    exploded = records_explode(decoded, "records", with_index=with_index)
    flat = record_flatten(exploded, order_fields)
    flat = flat.withColumn("key", E.key_decode("key"))
    if fields is not None:
        keep = ["key", "partition", "offset", "topic", "timestamp"] + (["order_index"] if with_index else [])
        return with_zone(flat).select("zone", *keep, *order_fields)
    if not keep_payload:
        flat = flat.withColumn("avro_value", F.when(F.col("order_id").isNull(), F.col("avro_value")))
    if with_index:
        flat = flat.withColumn("order_index", F.when(F.col("order_id").isNotNull(), F.col("order_index")))
        cols = ZONE_COLUMNS[:6] + ["order_index"] + ZONE_COLUMNS[6:]
    else:
        cols = ZONE_COLUMNS
    return with_zone(flat).select("zone", *cols)
