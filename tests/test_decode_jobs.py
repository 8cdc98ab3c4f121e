"""Decode operators on byte vectors, and against the Avro reader bundled with Spark."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from schemas import ORDERS_V2, REGISTRY_DDL, REGISTRY_ROWS, VECTORS, vector_bytes
from tidewater.operators.avro_schema import parse_schema
from tidewater.operators.routing import ingest_transform
from tidewater.plans.consume import decode_orders, order_rows
from tidewater.sources.log import ENVELOPE
from tidewater.sources.registry import Registry, registry_rows


@pytest.fixture(scope="module")
def vector_log(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [
        (f"k{i}".encode(), vector_bytes(hexv), "t", 0, i, base + dt.timedelta(minutes=i), 0)
        for i, (_, hexv, _, _) in enumerate(VECTORS)
    ]
    return spark.createDataFrame(rows, ENVELOPE)


@pytest.fixture(scope="module")
def registry(spark):
    return Registry(registry_rows(spark.createDataFrame(REGISTRY_ROWS, REGISTRY_DDL)))


def test_fixed_ingest_routes_each_vector(spark, vector_log):
    zoned = ingest_transform(vector_log, parse_schema(ORDERS_V2))
    got = {r["offset"]: (r["raw"], r["dlq"]) for r in zoned.groupBy("offset").agg(
        F.count(F.when(F.col("zone") == "raw", 1)).alias("raw"),
        F.count(F.when(F.col("zone") == "dlq", 1)).alias("dlq")).collect()}
    for i, (name, _, n_raw, _) in enumerate(VECTORS):
        assert got[i] == (n_raw, 0 if n_raw else 1), name


def test_fixed_ingest_keeps_the_stripped_bytes_and_key(spark, vector_log):
    zoned = ingest_transform(vector_log, parse_schema(ORDERS_V2)).where("offset = 0").collect()
    assert zoned[0]["key"] == "k0"
    assert bytes(zoned[0]["avro_value"]) == vector_bytes(VECTORS[0][1])[5:]
    assert zoned[0]["products"][0]["uuid"] == 1123


def test_decode_by_schema_id_error_codes(spark, vector_log, registry):
    decoded = decode_orders(vector_log, registry, registry.node(2))
    got = {r["offset"]: r["error"] for r in decoded.select("offset", "error").collect()}
    for i, (name, _, _, error) in enumerate(VECTORS):
        assert got[i] == error, name


def test_v1_message_reads_with_default_uuid_and_empty_array_has_no_error(spark, vector_log, registry):
    rows = {(r["offset"], r["order_index"]): r for r in order_rows(decode_orders(vector_log, registry, registry.node(2))).collect()}
    v1 = rows[(2, 0)]
    assert v1["schema_id"] == 1 and v1["products"][0]["uuid"] == 1123
    empty = rows[(6, None)]
    assert empty["error"] is None and empty["order_id"] is None


def _java_decode(spark, writer_json, reader_json, body):
    jvm = spark._jvm
    writer = jvm.org.apache.avro.Schema.Parser().parse(writer_json)
    reader = jvm.org.apache.avro.Schema.Parser().parse(reader_json)
    datum_reader = jvm.org.apache.avro.generic.GenericDatumReader(writer, reader)
    decoder = jvm.org.apache.avro.io.DecoderFactory.get().binaryDecoder(bytearray(body), None)
    return datum_reader.read(None, decoder)


def _java_orders(rec):
    out = []
    for i in range(rec.size()):
        o = rec.get(i)
        products = o.get("products")
        items = []
        for j in range(products.size()):
            p = products.get(j)
            u = p.get("uuid")
            items.append((str(p.get("name")), float(p.get("price")), None if u is None else int(u)))
        out.append((int(o.get("order_id")), str(o.get("customer")), str(o.get("description")), float(o.get("price")), items))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_decoding_agrees_with_the_bundled_avro_reader(spark, request, which):
    from tidewater.plans import common as C

    sf001 = request.getfixturevalue(which)
    reg = C.registry(spark, sf001)
    log = C.order_log(spark, sf001)
    decoded = order_rows(decode_orders(log.dropDuplicates(["topic", "partition", "offset"]), reg, reg.node(2)))
    ours = {}
    for r in decoded.where("error is null and order_id is not null").collect():
        ours.setdefault((r["topic"], r["partition"], r["offset"]), []).append(
            (r["order_index"], (r["order_id"], r["customer"], r["description"], r["price"],
                                [(p["name"], p["price"], p["uuid"]) for p in r["products"]])))
    messages = log.where("substr(value, 1, 1) = X'00'").select(
        "topic", "partition", "offset", "value", F.conv(F.hex(F.substring("value", 2, 4)), 16, 10).cast("int").alias("sid")
    ).where("sid in (1, 2) and length(value) > 5").dropDuplicates(["topic", "partition", "offset"]).collect()
    reader_json = reg.inlined_json(2)
    checked = 0
    for m in messages:
        key = (m["topic"], m["partition"], m["offset"])
        try:
            java = _java_orders(_java_decode(spark, reg.inlined_json(m["sid"]), reader_json, bytes(m["value"])[5:]))
        except Exception:
            java = None
        mine = [o for _, o in sorted(ours.get(key, []))] or None
        if java == [] and mine is None:
            continue
        if java is not None and mine is not None:
            java = [tuple(o[:4]) + ([tuple(p) for p in o[4]],) for o in java]
            mine = [tuple(o[:4]) + ([tuple(p) for p in o[4]],) for o in mine]
            assert [repr(o) for o in mine] == [repr(o) for o in java], key
        else:
            assert java is None and mine is None, key
        checked += 1
    assert checked > 100


def _java_mixed(rec):
    member = rec.get("oneof_type") if rec.getSchema().getName() == "AllTypes" else rec
    name = member.getSchema().getName()
    if name == "Customer":
        return ("customer", int(member.get("customer_id")), str(member.get("customer_name")),
                str(member.get("customer_email")), str(member.get("customer_address")))
    return ("product", int(member.get("product_id")), str(member.get("product_name")), float(member.get("product_price")))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_mixed_decoding_agrees_with_the_bundled_avro_reader(spark, request, which):
    from tidewater.plans import common as C
    from tidewater.plans.consume import mixed_consume

    sf = request.getfixturevalue(which)
    reg = C.registry(spark, sf)
    ours = {}
    for r in mixed_consume(spark, sf).collect():
        pos = (r["topic"], r["partition"], r["offset"])
        if r["record_type"] == "customer":
            ours[pos] = ("customer", r["customer_id"], r["customer_name"], r["customer_email"], r["customer_address"])
        elif r["record_type"] == "product":
            ours[pos] = ("product", r["product_id"], r["product_name"], r["product_price"])
        else:
            ours[pos] = r["error"]
    checked = 0
    for m in C.mixed_log(spark, sf).collect():
        pos = (m["topic"], m["partition"], m["offset"])
        v = None if m["value"] is None else bytes(m["value"])
        if v is None or len(v) <= 5 or v[0] != 0:
            assert isinstance(ours[pos], str)
            continue
        sid = int.from_bytes(v[1:5], "big")
        if sid not in (3, 4, 5):
            assert ours[pos] in ("unknown_schema", "incompatible_schema")
            continue
        schema = reg.inlined_json(sid)
        try:
            java = _java_mixed(_java_decode(spark, schema, schema, v[5:]))
        except Exception:
            java = "malformed"
        assert ours[pos] == java, pos
        checked += 1
    assert checked > 20


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.binary(max_size=80)), min_size=20, max_size=120))
def test_arbitrary_values_never_fail_and_reach_one_zone(spark, registry, values):
    # made-up message values: arbitrary bytes standing in for corrupted messages
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(b"k", v, "t", 0, i, base, 0) for i, v in enumerate(values)]
    log = spark.createDataFrame(rows, ENVELOPE)
    zoned = ingest_transform(log, parse_schema(ORDERS_V2))
    per_message = zoned.groupBy("offset").agg(F.count_distinct("zone").alias("z"), F.count(F.lit(1)).alias("n"))
    got = per_message.collect()
    assert len(got) == len(values) and all(r["z"] == 1 for r in got)
    decoded = decode_orders(log, registry, registry.node(2)).select("offset", "error").collect()
    assert len(decoded) == len(values)


def test_registry_is_read_again_when_its_files_change(spark, tmp_path):
    from tidewater.sources.registry import load_registry

    path = str(tmp_path / "registry")
    spark.createDataFrame(REGISTRY_ROWS[:2], REGISTRY_DDL).write.parquet(path)
    assert load_registry(spark, path).ids == [1, 2]
    assert load_registry(spark, path) is load_registry(spark, path)
    spark.createDataFrame(REGISTRY_ROWS[2:], REGISTRY_DDL).write.mode("append").parquet(path)
    assert load_registry(spark, path).ids == [1, 2, 3, 4, 5]


def test_new_schemas_are_tried_as_readers_of_their_topics(spark, sf001):
    from tidewater.plans import common as C
    from tidewater.plans.consume import reader_schema_trial

    rows = reader_schema_trial(spark, sf001).collect()
    sizes = {r["topic"]: r["n"] for r in C.order_log(spark, sf001).select("topic", "partition", "offset").distinct()
             .groupBy("topic").agg(F.count("*").alias("n")).collect()}
    tried = spark.read.parquet(f"{sf001}/registry_updates.parquet").collect()
    for t in tried:
        mine = [r for r in rows if (f"{r['topic']}-value", r["version"], r["reader_id"]) == (t["subject"], t["version"], t["schema_id"])]
        assert sum(r["n_messages"] for r in mine) == sizes[t["subject"].removesuffix("-value")]
        # The field that schema 9 renamed has no default, so it reads only its own messages.
        readable = {r["writer_id"] for r in mine if r["error"] == "ok"}
        assert readable <= ({9} if t["schema_id"] == 9 else {1, 2, 7})
        assert all((r["writer_id"] is None) == (r["error"] in ("tombstone", "too_short", "bad_magic")) for r in mine)
    assert len(rows) == len({(r["topic"], r["version"], r["writer_id"], r["error"]) for r in rows})
