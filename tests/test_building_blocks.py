"""Building blocks run alone agree with the jobs they make up."""

import pytest
from pyspark.sql import functions as F

from frames import spark_rows
from tidewater.plans import building_blocks as B
from tidewater.plans import consume as Q
from tidewater.plans import ingest as I


def test_flatten_and_filters_make_up_the_zones(spark, sf001):
    zones = I.order_batch_ingest(spark, sf001)
    assert spark_rows(B.accepted_rows(spark, sf001)) == spark_rows(zones.where("zone = 'raw'").drop("zone"))
    assert spark_rows(B.dead_letter_rows(spark, sf001)) == spark_rows(zones.where("zone = 'dlq'").drop("zone"))
    assert spark_rows(B.raw_zone_append(spark, sf001)) == spark_rows(zones.where("zone = 'raw'").drop("zone"))


def test_header_add_rebuilds_every_framed_value(spark, sf001):
    rows = B.header_add(spark, sf001)
    assert rows.count() > 0 and rows.where("not same").count() == 0


def test_key_encode_and_decode(spark, sf001):
    keys = B.key_encode(spark, sf001).collect()
    assert all(bytes(r["key"]) == f"{r['record_type']}{r['record_id']}".encode() for r in keys)
    decoded = B.key_decode(spark, sf001).where("key is not null").limit(5).collect()
    assert all(isinstance(r["key"], str) for r in decoded)


def test_schema_evolution_both_ways(spark, sf001):
    back = B.evolve_backward(spark, sf001).select(F.explode("records").alias("o")).select(F.explode("o.products").alias("p"))
    assert back.count() > 0 and back.where("p.uuid != 1123 or p.uuid is null").count() == 0
    fwd = B.evolve_forward(spark, sf001)
    assert "uuid" not in fwd.schema["records"].dataType.elementType["products"].dataType.elementType.names


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_skip_errors_counts_match_the_error_summary(spark, request, which):
    sf001 = request.getfixturevalue(which)
    errors = B.decode_skip_errors(spark, sf001).groupBy("topic", "error").count()
    summary = Q.decode_error_summary(spark, sf001).where("error != 'ok'")
    assert spark_rows(errors) == spark_rows(summary.select("topic", "error", F.col("n_messages").alias("count")))


def test_encoders_round_trip_through_the_decoder(spark, sf001):
    framed = B.encode_framed(spark, sf001)
    assert framed.where("substr(value, 1, 5) != X'0000000002'").count() == 0
    merged = B.types_merge(spark, sf001)
    assert merged.where("(member.member0 is null) = (member.member1 is null)").count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_account_activity_matches_the_full_consume(spark, request, which):
    sf001 = request.getfixturevalue(which)
    rows = Q.order_consume_by_schema_id(spark, sf001).collect()
    ts = {(r["topic"], r["partition"], r["offset"]): r["timestamp"]
          for r in spark.read.parquet(f"{sf001}/order_log.parquet").select("topic", "partition", "offset", "timestamp").collect()}
    expected = {}
    for r in rows:
        pos = (r["topic"], r["partition"], r["offset"])
        e = expected.setdefault(r["key"], {"msgs": set(), "orders": 0, "errors": set(), "ts": []})
        e["msgs"].add(pos)
        e["orders"] += r["order_id"] is not None
        if r["error"] is not None:
            e["errors"].add(pos)
        e["ts"].append(ts[pos])
    got = {r["key"]: r for r in Q.account_activity(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        assert (g["n_messages"], g["n_orders"], g["n_errors"]) == (len(e["msgs"]), e["orders"], len(e["errors"]))
        assert (g["first_ts"], g["last_ts"]) == (min(e["ts"]), max(e["ts"]))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_uuid_default_audit_brute_force(spark, request, which):
    from collections import Counter

    sf = request.getfixturevalue(which)
    counts = Counter()
    for r in Q.order_consume_by_schema_id(spark, sf).where("error is null and order_id is not null").collect():
        for p in r["products"]:
            if r["schema_id"] == 1:
                state = "default"
            elif p["uuid"] is None:
                state = "null"
            elif p["uuid"] == 1123:
                state = "equals_default"
            else:
                state = "value"
            counts[(r["schema_id"], state)] += 1
    got = {(r["schema_id"], r["uuid_state"]): r["n_lines"] for r in Q.uuid_default_audit(spark, sf).collect()}
    assert got == dict(counts)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_order_lines_are_the_decoded_products_in_order(spark, request, which):
    sf = request.getfixturevalue(which)
    expected = []
    for r in Q.order_consume_by_schema_id(spark, sf).where("error is null and order_id is not null").collect():
        for i, p in enumerate(r["products"]):
            expected.append((r["topic"], r["partition"], r["offset"], r["order_index"], i, r["order_id"],
                             p["name"], p["price"], p["uuid"]))
    got = Q.order_lines_explode(spark, sf)
    assert got.columns == ["topic", "partition", "offset", "order_index", "line_index", "order_id", "name", "price", "uuid"]
    from frames import normalise
    assert spark_rows(got) == normalise(expected)
