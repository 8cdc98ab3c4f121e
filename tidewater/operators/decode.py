"""Decode operators: Avro message bodies to typed nested columns.

Both operators are DataFrame -> DataFrame and work the same on batch and
streaming frames. The Avro work is one column function per row
(:mod:`tidewater.functions.avro`): Spark's native ``from_avro`` when the
session has it, otherwise a scalar Arrow UDF that receives only the message
bytes. Header checks, routing and flattening stay native expressions.

* :func:`decode_fixed` reads every body with one schema and turns any failure
  into null, the way ``from_avro`` does in PERMISSIVE mode.
* :func:`decode_by_schema_id` reads each body with the writer schema its header
  names, resolved to one reader schema, and reports an error code per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import envelope as E
from tidewater.functions.avro import avro_decode, avro_decode_by_id
from tidewater.operators.avro_schema import Node, keep_fields
from tidewater.sources.registry import Registry


def spread_for_python(df: DataFrame) -> DataFrame:
    """Give CPU-bound Python work at least one task per core.

    A batch scan read as fewer partitions than the cluster has cores (one
    small file, one row group) is spread round-robin over the cores; scans
    that already have enough partitions, inputs behind a shuffle and streams
    are left as they are, so at scale this adds no shuffle. Checking costs
    planning only, never a job.
    """
    if df.isStreaming:
        return df
    # Behind a shuffle the partitions are already sized by adaptive execution;
    # asking such a plan for its partition count would run the shuffle.
    plan = df._jdf.queryExecution().executedPlan()
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def decode_fixed(
    df: DataFrame, value_col: str, schema: Node, out_col: str, skip: int = 0, exact: bool = False,
    fields: list[str] | None = None,
) -> DataFrame:
    """Append ``out_col``: each value decoded with ``schema`` after skipping ``skip`` bytes.

    A null value, too few bytes, or bytes that are not one datum give null.
    Bytes after a complete datum are ignored, unless ``exact`` asks that the
    datum use every byte (a stricter test for bytes of unknown origin).
    ``fields`` keeps only those record fields in the output (the rest are
    read past, not built), like a column projection pushed into the decoder.
    """
    reader = keep_fields(schema, fields) if fields else None
    return spread_for_python(df).withColumn(
        out_col, avro_decode(value_col, schema, skip=skip, exact=exact, reader=reader)
    )


def decode_by_schema_id(
    df: DataFrame,
    value_col: str,
    registry: Registry,
    reader: Node,
    out_col: str,
    id_col: str = "schema_id",
    error_col: str = "error",
    reader_for_id: dict[int, Node] | None = None,
    unwrap_for_id: dict[int, str] | None = None,
    keep_value: bool = False,
    fields: list[str] | None = None,
) -> DataFrame:
    """Append ``id_col``, ``error_col`` and ``out_col`` decoded with the header's writer schema.

    Error codes, first that applies: tombstone, too_short, bad_magic,
    unknown_schema, incompatible_schema, malformed. Header checks are native
    expressions; only messages that pass them are decoded. ``reader_for_id``
    overrides the reader per writer id (a reader that follows the header, as
    for topics carrying several record types); ``unwrap_for_id`` names a
    top-level record field whose value is kept instead of the record, so that
    a wrapper record and its bare members decode to one shape. The value
    column is dropped unless ``keep_value``. ``fields`` decodes only those
    record fields; compatibility, and so every error code, is still judged
    against the full reader.
    """
    reader_for_id = reader_for_id or {}
    readers: dict[int, Node] = {sid: reader_for_id.get(sid, reader) for sid in registry.ids}
    known = registry.ids
    readable = [sid for sid in known if sid in registry.readable_ids(readers[sid])]
    staged = spread_for_python(df).withColumn(id_col, E.header_schema_id(value_col)).withColumn(
        error_col, E.header_error(value_col, known, readable)
    )
    out_reader = keep_fields(reader, fields) if fields else reader
    writers = {sid: registry.node(sid) for sid in readable}
    result = avro_decode_by_id(value_col, id_col, error_col, writers, out_reader, unwrap_for_id, E.HEADER_BYTES)
    out = (
        staged.withColumn("_decoded", result)
        .withColumn(error_col, F.col("_decoded.error"))
        .withColumn(out_col, F.col("_decoded.decoded"))
        .drop("_decoded")
    )
    return out if keep_value else out.drop(value_col)


def distinct_messages(log: DataFrame, *columns: str) -> DataFrame:
    """One row per (topic, partition, offset), keeping ``columns``.

    Rows at one log position are exact copies, so a distinct over the position
    and columns that depend only on it is a dedup by position. It runs as a
    hash aggregate with map-side combine; positions are unique keys, so the
    shuffle is even whatever the key or topic skew.
    """
    cols = ["topic", "partition", "offset"] + [c for c in columns if c not in ("topic", "partition", "offset")]
    return log.select(*cols).distinct()
