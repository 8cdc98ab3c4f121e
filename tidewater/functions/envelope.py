"""Column functions on message envelopes: keys and the five-byte registry header.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never leaves the JVM. The framed wire format is one magic
byte ``0x00``, the writer schema id as a 4-byte big-endian integer, and then
one Avro datum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5
MAGIC = 0

# Error codes of registry-aware decoding, in the order they are tested.
TOMBSTONE = "tombstone"
TOO_SHORT = "too_short"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
INCOMPATIBLE_SCHEMA = "incompatible_schema"
MALFORMED = "malformed"
ERROR_CODES = (TOMBSTONE, TOO_SHORT, BAD_MAGIC, UNKNOWN_SCHEMA, INCOMPATIBLE_SCHEMA, MALFORMED)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_decode(key: Column | str) -> Column:
    """Key bytes as UTF-8 text; invalid bytes are kept as they are."""
    return _c(key).cast("string")


def key_encode(prefix: str, number: Column | str) -> Column:
    """A key made of a text prefix and a number, as UTF-8 bytes (``customer12``)."""
    return F.encode(F.concat(F.lit(prefix), _c(number).cast("string")), "UTF-8")


def header_strip(value: Column | str) -> Column:
    """The value without its first five bytes, not looking at them."""
    return F.substring(_c(value), HEADER_BYTES + 1, 2147483647)


def value_length(value: Column | str) -> Column:
    """Byte length of the value; null for a null value."""
    return F.length(_c(value))


def header_magic(value: Column | str) -> Column:
    """First byte as 0-255; null for a null or empty value."""
    v = _c(value)
    first = F.substring(v, 1, 1)
    return F.when(F.length(v) >= 1, F.conv(F.hex(first), 16, 10).cast("int"))


def header_schema_id(value: Column | str) -> Column:
    """Bytes 2 to 5 as an unsigned big-endian number; null if missing or beyond the int range."""
    v = _c(value)
    as_long = F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).try_cast("bigint")
    return F.when((F.length(v) >= HEADER_BYTES) & (as_long <= 2147483647), as_long.cast("int"))


def header_ok(value: Column | str) -> Column:
    """More than five bytes, magic byte 0 and a readable schema id."""
    v = _c(value)
    return (
        v.isNotNull()
        & (F.length(v) > HEADER_BYTES)
        & (header_magic(v) == MAGIC)
        & header_schema_id(v).isNotNull()
    )


def framed_schema_id(value: Column | str) -> Column:
    """The header's schema id for properly framed values, else null."""
    return F.when(header_ok(value), header_schema_id(value))


def header_add(schema_id: int | Column, body: Column | str) -> Column:
    """Prefix a body with the magic byte and a 4-byte big-endian schema id."""
    sid = F.lit(schema_id) if isinstance(schema_id, int) else schema_id
    header = F.unhex(F.concat(F.lit("00"), F.lpad(F.hex(sid.cast("bigint")), 8, "0")))
    return F.concat(header, _c(body))


def header_error(value: Column | str, known_ids: list[int], readable_ids: list[int]) -> Column:
    """First header-level error code, or null when the body should be decoded.

    ``known_ids`` are the registered schema ids; ``readable_ids`` those whose
    schema resolves to the reader.
    """
    v = _c(value)
    sid = header_schema_id(v)
    return (
        F.when(v.isNull(), F.lit(TOMBSTONE))
        .when(F.length(v) <= HEADER_BYTES, F.lit(TOO_SHORT))
        .when(header_magic(v) != MAGIC, F.lit(BAD_MAGIC))
        .when(sid.isNull() | ~sid.isin(known_ids or [-1]), F.lit(UNKNOWN_SCHEMA))
        .when(~sid.isin(readable_ids or [-1]), F.lit(INCOMPATIBLE_SCHEMA))
    )


# Unicode White_Space at either end of the text (Java's (?U) makes \s Unicode-aware).
_OUTER_SPACE = r"(?U)^\s|\s$"


def key_problem(key: Column | str) -> Column:
    """Why a key cannot serve as a clean text key, or null when it can."""
    k = _c(key)
    text = k.cast("string")
    return (
        F.when(k.isNull(), F.lit("null_key"))
        .when(~F.is_valid_utf8(text), F.lit("invalid_utf8"))
        .when(text.rlike(_OUTER_SPACE), F.lit("outer_space"))
    )
