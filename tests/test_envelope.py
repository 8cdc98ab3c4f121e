"""Key and header column functions on edge cases built here."""

from pyspark.sql import functions as F

from tidewater.functions import envelope as E


def _values(spark, rows):
    return spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "i int, value binary")


def test_header_fields_on_short_odd_and_overflowing_values(spark):
    # made-up message values, several deliberately malformed
    rows = [
        None,
        b"",
        b"\x00\x00\x00\x02",            # four bytes: no id
        b"\x00\x00\x00\x00\x02",        # header only
        b"\x00\x00\x00\x00\x02\x02",    # header and a body byte
        b"\xff\x00\x00\x00\x02\x02",    # magic 255
        b"\x00\xff\xff\xff\xff\x02",    # id beyond the int range
        b"\x00\x7f\xff\xff\xff\x02",    # largest int id
    ]
    got = {
        r["i"]: (r["len"], r["magic"], r["sid"], r["ok"], r["framed"], r["error"])
        for r in _values(spark, rows).select(
            "i",
            E.value_length("value").alias("len"),
            E.header_magic("value").alias("magic"),
            E.header_schema_id("value").alias("sid"),
            E.header_ok("value").alias("ok"),
            E.framed_schema_id("value").alias("framed"),
            E.header_error("value", [2], [2]).alias("error"),
        ).collect()
    }
    assert got[0] == (None, None, None, False, None, "tombstone")
    assert got[1] == (0, None, None, False, None, "too_short")
    assert got[2] == (4, 0, None, False, None, "too_short")
    assert got[3] == (5, 0, 2, False, None, "too_short")
    assert got[4] == (6, 0, 2, True, 2, None)
    assert got[5] == (6, 255, 2, False, None, "bad_magic")
    assert got[6] == (6, 0, None, False, None, "unknown_schema")
    assert got[7] == (6, 0, 2147483647, True, 2147483647, "unknown_schema")


def test_header_add_and_strip_round_trip(spark):
    df = _values(spark, [b"\x02\x04", b""])
    framed = df.select("i", E.header_add(7, F.col("value")).alias("framed"))
    rows = {r["i"]: bytes(r["framed"]) for r in framed.collect()}
    assert rows[0] == b"\x00\x00\x00\x00\x07\x02\x04"
    back = framed.select("i", E.header_strip("framed").alias("body")).collect()
    assert {r["i"]: bytes(r["body"]) for r in back} == {0: b"\x02\x04", 1: b""}


def test_key_problems(spark):
    # made-up keys, one deliberately not UTF-8
    keys = [
        None,
        b"acct-1",
        b"acct-\xff\xfe",              # not UTF-8
        b"acct-1 ",                    # trailing space
        " acct-1".encode(),       # leading no-break space
        "acct-1　".encode(),       # trailing ideographic space
        "acct-é".encode(),        # accented, clean
    ]
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "i int, key binary")
    got = {r["i"]: r["p"] for r in df.select("i", E.key_problem("key").alias("p")).collect()}
    assert got == {0: "null_key", 1: None, 2: "invalid_utf8", 3: "outer_space", 4: "outer_space", 5: "outer_space", 6: None}


def test_key_encode_and_decode(spark):
    df = spark.createDataFrame([(12,), (0,)], "n bigint")
    rows = df.select(E.key_encode("customer", "n").alias("k")).select(E.key_decode("k").alias("t")).collect()
    assert sorted(r["t"] for r in rows) == ["customer0", "customer12"]
