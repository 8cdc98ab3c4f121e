"""Avro column functions: decode and encode message bodies inside a projection.

``avro_decode``, ``avro_decode_by_id`` and ``avro_encode`` return Columns, like
Spark's ``from_avro`` / ``to_avro``. There are two back ends:

* **native**: Spark's own ``from_avro`` / ``to_avro`` (JVM, whole-stage code
  generation), for sessions with the spark-avro module. A malformed record
  comes out as a struct of nulls there, without an error code;
* **arrow**: a scalar Arrow UDF around :mod:`tidewater.operators.avro_codec`.
  Only the UDF's input columns travel to Python, in Arrow batches; all other
  columns stay in the JVM, and Parquet column pruning still reaches the scan.

The back end is chosen per session (``tidewater.avro.backend``: ``arrow``, the
default, ``native``, or ``auto``, which probes once whether ``from_avro`` analyses).
The UDFs are marked nondeterministic only so that the optimizer never
duplicates them into several expressions, which would decode twice.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidewater.operators.avro_codec import (
    EncodeError, Incompatible, Malformed, column_of, fields_reader, read_body, value_reader, write_value,
)
from tidewater.operators.avro_schema import Node, spark_type, to_json
from tidewater.session import ship_package

BACKEND_CONF = "tidewater.avro.backend"
_NATIVE: dict[str, bool] = {}


def schema_text(node: Node) -> str:
    return json.dumps(to_json(node))


def native_available(spark: SparkSession) -> bool:
    """Whether this session is set to use Spark's own Avro functions; ``auto`` checks once per application if they load."""
    mode = (spark.conf.get(BACKEND_CONF, "arrow") or "arrow").lower()
    if mode in ("arrow", "native"):
        return mode == "native"
    app = spark.sparkContext.applicationId
    if app not in _NATIVE:
        try:
            from pyspark.sql.avro.functions import from_avro

            spark.range(1).select(from_avro(F.lit(None).cast("binary"), '"int"')).collect()
            _NATIVE[app] = True
        except Exception:
            _NATIVE[app] = False
    return _NATIVE[app]


def _body(col: Column, skip: int) -> Column:
    return F.substring(col, skip + 1, 2147483647) if skip else col


def avro_decode(col: Column | str, schema: Node, skip: int = 0, exact: bool = False, reader: Node | None = None) -> Column:
    """One datum of ``schema`` per value, after skipping ``skip`` bytes; null when the bytes do not decode.

    Bytes after a complete datum are ignored unless ``exact`` requires the
    datum to use every byte. ``reader`` (for example ``keep_fields(schema,
    [...])``) reads the datum into a narrower shape; skipped fields are still
    checked, so what decodes does not change.
    """
    c = F.col(col) if isinstance(col, str) else col
    spark = SparkSession.getActiveSession()
    reader = reader or schema
    if spark is not None and not exact and native_available(spark):
        from pyspark.sql.avro.functions import from_avro

        options = {"mode": "PERMISSIVE", "avroSchema": schema_text(reader)}
        return from_avro(_body(c, skip), schema_text(schema), options)
    out_type = spark_type(reader)
    arrow_type = to_arrow_type(out_type)
    if spark is not None:
        ship_package(spark)

    def decode_batch(values: pa.Array) -> pa.Array:
        column = column_of(reader)
        read = value_reader(schema, column)
        for body in values.to_pylist():
            if body is None or len(body) < skip:
                column.add(None)
                continue
            try:
                read_body(read, column, body, skip, exact)
            except (Malformed, Incompatible):
                pass  # the column holds a null
        return column.array(arrow_type)

    return F.arrow_udf(decode_batch, out_type).asNondeterministic()(c)


def avro_decode_by_id(
    value: Column | str,
    schema_id: Column | str,
    error: Column | str,
    writers: dict[int, Node],
    reader: Node,
    unwrap: dict[int, str] | None = None,
    header_bytes: int = 5,
) -> Column:
    """``struct<error, decoded>``: each body decoded with its writer schema resolved to ``reader``.

    ``writers`` maps the schema ids that ``reader`` can read to their schemas;
    rows whose ``error`` is already set are not decoded. A body that is
    not one datum of its writer gets error ``malformed``; a union branch the
    reader cannot read gets ``incompatible_schema``. ``unwrap`` names, for some
    ids, the field of the written record that holds the value for ``reader``.
    """
    from tidewater.functions.envelope import INCOMPATIBLE_SCHEMA, MALFORMED

    v, sid, err = (F.col(x) if isinstance(x, str) else x for x in (value, schema_id, error))
    unwrap = unwrap or {}
    out_type = spark_type(reader)
    spark = SparkSession.getActiveSession()
    if spark is not None and native_available(spark):
        from pyspark.sql.avro.functions import from_avro

        body = _body(v, header_bytes)
        decoded = F.lit(None).cast(out_type)
        for i, writer in writers.items():
            read_as = writer if i in unwrap else reader
            one = from_avro(body, schema_text(writer), {"mode": "PERMISSIVE", "avroSchema": schema_text(read_as)})
            if i in unwrap:
                one = one.getField(unwrap[i])
            decoded = F.when(sid == F.lit(i), one).otherwise(decoded)
        decoded = F.when(err.isNull(), decoded)
        final_error = F.when(err.isNotNull(), err).when(decoded.isNull(), F.lit(MALFORMED))
        return F.struct(final_error.alias("error"), decoded.alias("decoded"))
    result_type = f"struct<error:string,decoded:{out_type.simpleString()}>"
    arrow_type = to_arrow_type(out_type)
    if spark is not None:
        ship_package(spark)

    def decode_batch(values: pa.Array, ids: pa.Array, errors: pa.Array) -> pa.Array:
        column = column_of(reader)
        readers = {
            i: fields_reader(writer, {unwrap[i]: column}) if i in unwrap else value_reader(writer, column)
            for i, writer in writers.items()
        }
        errs = errors.to_pylist()
        for i, (body, writer_id) in enumerate(zip(values.to_pylist(), ids.to_pylist())):
            if errs[i] is not None:
                column.add(None)
                continue
            try:
                read_body(readers[writer_id], column, body, header_bytes)
            except Malformed:
                errs[i] = MALFORMED
            except Incompatible:
                errs[i] = INCOMPATIBLE_SCHEMA
        return pa.StructArray.from_arrays([pa.array(errs, pa.string()), column.array(arrow_type)], ["error", "decoded"])

    return F.arrow_udf(decode_batch, result_type).asNondeterministic()(v, sid, err)


def avro_encode(col: Column | str, schema: Node, on_error: str = "raise") -> Column:
    """Avro binary of each value (shaped like ``spark_type(schema)``), with no header.

    A value that breaks the schema raises (the job fails and nothing is
    committed), or gives null with ``on_error="null"``.
    """
    if on_error not in ("raise", "null"):
        raise ValueError("on_error must be 'raise' or 'null'")
    c = F.col(col) if isinstance(col, str) else col
    spark = SparkSession.getActiveSession()
    if spark is not None and on_error == "raise" and native_available(spark):
        from pyspark.sql.avro.functions import to_avro

        return to_avro(c, schema_text(schema))
    raise_errors = on_error == "raise"
    if spark is not None:
        ship_package(spark)

    def encode_batch(values: pa.Array) -> pa.Array:
        out = []
        for v in values.to_pylist():
            buf = bytearray()
            try:
                write_value(buf, schema, v)
                out.append(bytes(buf))
            except EncodeError as exc:
                if raise_errors:
                    raise EncodeError(f"record breaks the schema: {exc}") from None
                out.append(None)
        return pa.array(out, type=pa.binary())

    return F.arrow_udf(encode_batch, "binary").asNondeterministic()(c)
