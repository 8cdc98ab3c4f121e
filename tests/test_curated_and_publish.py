"""Curated tables against brute force, and publish laws."""

import zlib

import pytest
from pyspark.sql import functions as F

from frames import spark_rows
from tidewater.plans import consume as Q
from tidewater.plans import curated as Cu
from tidewater.plans import publish as P


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_orders_upsert_winner_is_the_latest_version(spark, request, which):
    sf001 = request.getfixturevalue(which)
    table = {r["order_id"]: r for r in Cu.orders_upsert(spark, sf001).collect()}
    versions = {}
    for r in Q.decoded_orders(spark, sf001).collect():
        versions.setdefault(r["order_id"], []).append(r)
    assert set(table) == set(versions)
    for oid, vs in versions.items():
        win = max(vs, key=lambda r: (r["timestamp"], r["topic"], r["partition"], r["offset"], r["order_index"]))
        got = table[oid]
        assert got["n_versions"] == len(vs)
        assert (got["topic"], got["partition"], got["offset"]) == (win["topic"], win["partition"], win["offset"])
        assert got["description"] == win["description"]


def test_merging_in_two_batches_equals_one(spark, sf001, tmp_path):
    orders = Q.decoded_orders(spark, sf001)
    cut = F.lit("2026-03-05T00:00:00Z").cast("timestamp")
    one = Cu.merge_orders(spark, str(tmp_path / "one"), orders)
    Cu.merge_orders(spark, str(tmp_path / "two"), orders.where(F.col("timestamp") < cut))
    two = Cu.merge_orders(spark, str(tmp_path / "two"), orders.where(F.col("timestamp") >= cut))
    assert spark_rows(one) == spark_rows(two)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_customers_upsert_brute_force(spark, request, which):
    sf001 = request.getfixturevalue(which)
    got = {r["customer_id"]: r for r in Cu.customers_upsert(spark, sf001).collect()}
    from tidewater.plans import common as C
    import re
    events = {}
    for r in Q.decode_mixed(C.mixed_log(spark, sf001), C.registry(spark, sf001)).collect():
        if r["key"] is None or not re.fullmatch(r"customer[0-9]+", r["key"]):
            continue
        pos = (r["timestamp"], r["partition"], r["offset"])
        if r["error"] is None and r["record_type"] == "customer":
            events.setdefault(r["customer_id"], []).append((pos, r))
        elif r["error"] == "tombstone":
            events.setdefault(int(r["key"][8:]), []).append((pos, None))
    expected = {}
    for cid, evs in events.items():
        pos, rec = max(evs, key=lambda e: e[0])
        if rec is not None:
            expected[cid] = (rec["customer_name"], pos[2])
    assert {k: (v["customer_name"], v["offset"]) for k, v in got.items()} == expected


def test_revision_history_numbers_versions(spark, sf001):
    hist = Cu.order_revision_history(spark, sf001)
    counts = hist.groupBy("order_id").agg(F.max("revision").alias("m"), F.count(F.lit(1)).alias("n"))
    assert counts.where("m != n").count() == 0
    assert hist.where("revision = 1 and (prev_price is not null or price_changed)").count() == 0


def test_quantiles_are_ranks_within_tolerance(spark, sf01):
    rows = Cu.order_price_quantiles_approx(spark, sf01).collect()
    cur = Cu.current_orders(spark, sf01).where(~F.isnan("price"))
    for r in rows:
        prices = sorted(x["price"] for x in cur.where(F.col("topic") == r["topic"]).select("price").collect())
        n = len(prices)
        assert r["n_orders"] == n
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            lo = sum(1 for p in prices if p < v)
            hi = sum(1 for p in prices if p <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_distinct_accounts_within_five_percent(spark, sf01):
    from tidewater.plans import log_audit as L
    from tidewater.plans import common as C
    approx = {(r["topic"], r["day"]): r["approx_keys"] for r in L.distinct_accounts_approx(spark, sf01).collect()}
    exact = C.order_log(spark, sf01).groupBy("topic", C.utc_date("timestamp").alias("day")).agg(
        F.count_distinct("key").alias("n")).collect()
    for r in exact:
        assert abs(approx[(r["topic"], r["day"])] - r["n"]) <= 0.05 * max(r["n"], 1)


def test_framed_publish_partitions_offsets_and_round_trip(spark, sf001):
    out = P.order_publish_framed(spark, sf001).collect()
    assert out
    by_part = {}
    for r in out:
        assert r["partition"] == zlib.crc32(bytes(r["key"])) % 6
        assert bytes(r["value"])[:5] == b"\x00\x00\x00\x00\x02"
        by_part.setdefault(r["partition"], []).append((r["order_id"], r["offset"]))
    for rows in by_part.values():
        rows.sort()
        assert [o for _, o in rows] == list(range(len(rows)))
    assert P.publish_roundtrip_check(spark, sf001).count() == 0
    report = P.publish_delivery_report(spark, sf001).collect()
    total = spark.read.parquet(f"{sf001}/shop_orders.parquet").count()
    assert sum(r["n_messages"] for r in report) + report[0]["n_quarantined"] == total


def test_bare_publish_quarantines_bad_orders(spark, sf001, tmp_path):
    out = P.order_publish_bare(spark, sf001, root=str(tmp_path))
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    assert 0 < quarantined.count() and {r["reason"] for r in quarantined.collect()} <= {
        "null_customer", "null_description", "null_price", "null_line_name", "null_line_price"}
    assert spark_rows(out.select("order_id").union(quarantined.select("order_id"))) == spark_rows(orders.select("order_id"))
    framed = P.order_publish_framed(spark, sf001).select("order_id", F.expr("substring(value, 6)").alias("value"))
    assert spark_rows(out.select("order_id", "value")) == spark_rows(framed)
    assert spark.read.parquet(str(tmp_path / "log")).count() == out.count()


def test_strict_bare_publish_writes_nothing_on_bad_orders(spark, sf001, tmp_path):
    with pytest.raises(P.SchemaViolation):
        P.order_publish_bare(spark, sf001, strict=True, root=str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_mixed_publish_round_trips_through_mixed_decode(spark, sf001):
    from tidewater.plans import common as C
    out = P.mixed_publish(spark, sf001)
    log = out.select(F.encode("key", "UTF-8").alias("key"), "value", "topic", "partition", "offset",
                     F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    decoded = Q.decode_mixed(log, C.registry(spark, sf001))
    assert decoded.where("error is not null").count() == 0
    customers = spark.read.parquet(f"{sf001}/shop_customers.parquet").dropna()
    got = decoded.where("record_type = 'customer'").select("customer_id", "customer_name", "customer_email", "customer_address")
    assert spark_rows(got) == spark_rows(customers.select(F.col("customer_id").cast("int"), "customer_name", "customer_email", "customer_address"))


def test_late_messages_in_blocks_match_brute_force(spark, sf01):
    from tidewater.plans import log_audit as L
    from tidewater.plans import common as C
    msgs = L.positions(C.both_logs(spark, sf01), "timestamp")
    small_blocks = spark_rows(L.late_messages(msgs, 3600, block_size=7))
    one_block = spark_rows(L.late_messages(msgs, 3600, block_size=1 << 40))
    assert small_blocks == one_block and small_blocks


def test_bad_key_report_brute_force(spark, sf01):
    from tidewater.plans import log_audit as L
    from tidewater.plans import common as C
    got = {(r["topic"], r["partition"], r["offset"]): r["problem"] for r in L.bad_key_report(spark, sf01).collect()}
    expected = {}
    for r in C.both_logs(spark, sf01).select("topic", "partition", "offset", "key").distinct().collect():
        k = r["key"]
        pos = (r["topic"], r["partition"], r["offset"])
        if k is None:
            expected[pos] = "null_key"
            continue
        try:
            text = bytes(k).decode("utf-8")
        except UnicodeDecodeError:
            expected[pos] = "invalid_utf8"
            continue
        if text != text.strip():
            expected[pos] = "outer_space"
    assert got == expected


def test_revision_numbering_in_slices_matches_one_task(spark, sf001):
    orders = Q.decoded_orders(spark, sf001)
    sliced = Cu.revision_history(orders, hot_rows=2)
    whole = Cu.revision_history(orders, hot_rows=1 << 40)
    assert spark_rows(sliced) == spark_rows(whole)
    assert orders.groupBy("order_id").count().where("count > 2").count() > 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_revision_history_brute_force(spark, request, which):
    sf001 = request.getfixturevalue(which)
    import math
    got = {(r["order_id"], r["revision"]): r for r in Cu.order_revision_history(spark, sf001).collect()}
    by_id = {}
    for r in Q.decoded_orders(spark, sf001).collect():
        by_id.setdefault(r["order_id"], []).append(r)
    n = 0
    for oid, rows in by_id.items():
        rows.sort(key=lambda r: (r["timestamp"], r["topic"], r["partition"], r["offset"], r["order_index"]))
        for i, r in enumerate(rows, start=1):
            g = got[(oid, i)]
            assert (g["offset"], g["order_index"]) == (r["offset"], r["order_index"])
            prev = rows[i - 2]["price"] if i > 1 else None
            assert (g["prev_price"] is None) == (prev is None)
            if prev is not None and not math.isnan(prev):
                assert g["prev_price"] == prev
            n += 1
    assert n == len(got)


def test_merges_write_new_versions_and_keep_old_ones(spark, sf001, tmp_path):
    from tidewater.sources.tables import current_version, read_current
    orders = Q.decoded_orders(spark, sf001)
    path = str(tmp_path / "orders")
    Cu.merge_orders(spark, path, orders.limit(10))
    assert current_version(spark, path) == 0
    Cu.merge_orders(spark, path, orders)
    assert current_version(spark, path) == 1
    assert (tmp_path / "orders" / "version=0" / "_SUCCESS").exists()
    assert read_current(spark, path).count() == orders.select("order_id").distinct().count()


def test_a_repeated_batch_changes_nothing(spark, sf001, tmp_path):
    from tidewater.sources.tables import current_version
    orders = Q.decoded_orders(spark, sf001)
    cut = F.lit("2026-03-05T00:00:00Z").cast("timestamp")
    early, late = orders.where(F.col("timestamp") < cut), orders.where(F.col("timestamp") >= cut)
    path = str(tmp_path / "orders")
    for rows, batch in ((early, "a"), (late, "b"), (early, "a"), (late, "b")):
        merged = Cu.merge_orders(spark, path, rows, batch)
    assert current_version(spark, path) == 1
    assert spark_rows(merged) == spark_rows(Cu.merge_orders(spark, str(tmp_path / "once"), orders))


def test_a_merge_follows_one_that_failed(spark, sf001, tmp_path):
    from tidewater.sources.tables import current_version
    orders = Q.decoded_orders(spark, sf001).limit(10)
    Cu.merge_orders(spark, str(tmp_path / "orders"), orders, "a")
    # made-up remains of a merge that ended before its version was complete
    (tmp_path / "orders" / "version=1").mkdir()
    Cu.merge_orders(spark, str(tmp_path / "orders"), orders, "b")
    assert current_version(spark, str(tmp_path / "orders")) == 2


def test_orders_published_to_a_topic(spark, sf001, monkeypatch):
    sent = {}
    monkeypatch.setattr(P, "write_topic", lambda messages, servers, topic: sent.update(n=messages.count(), to=(servers, topic)))
    quarantined = P.publish_orders_to_topic(spark, sf001, "broker:9092", "shop.orders")
    assert sent["to"] == ("broker:9092", "shop.orders")
    assert sent["n"] + quarantined.count() == spark.read.parquet(f"{sf001}/shop_orders.parquet").count()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_line_catalog_check_brute_force(spark, request, which):
    sf001 = request.getfixturevalue(which)
    import math
    got = {(r["order_id"], r["line_index"]): r["problem"] for r in Cu.line_catalog_check(spark, sf001).collect()}
    catalog = {r["product_id"]: r for r in Cu.current_products(spark, sf001).collect()}
    expected = {}
    for o in Cu.current_orders(spark, sf001).collect():
        for i, p in enumerate(o["products"]):
            if p["uuid"] is None:
                continue
            c = catalog.get(p["uuid"])
            if c is None:
                expected[(o["order_id"], i)] = "unknown_product"
            elif p["name"] != c["product_name"]:
                expected[(o["order_id"], i)] = "name_differs"
            elif c["product_price"] is None or math.isnan(p["price"]) or math.isnan(c["product_price"]) \
                    or abs(p["price"] - c["product_price"]) > 0.005:
                expected[(o["order_id"], i)] = "price_differs"
    assert got == expected


def test_second_publish_continues_offsets_after_the_log_end(spark, sf001, tmp_path):
    from tidewater.sources.log import read_log

    messages, _, _ = P.framed_orders(spark, sf001, str(tmp_path / "w1"))
    log_path = str(tmp_path / "log")
    first = P.publish(spark, messages, log_path, "order_id", str(tmp_path / "w1"))
    messages2, _, _ = P.framed_orders(spark, sf001, str(tmp_path / "w2"))
    P.publish(spark, messages2, log_path, "order_id", str(tmp_path / "w2"))
    log = read_log(spark, log_path)
    per_part = log.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("offset").alias("d"), F.min("offset").alias("lo"), F.max("offset").alias("hi")
    ).collect()
    first_n = {r["partition"]: r["count"] for r in first.groupBy("partition").count().collect()}
    for r in per_part:
        assert r["n"] == r["d"] == 2 * first_n[r["partition"]]
        assert (r["lo"], r["hi"]) == (0, r["n"] - 1)


@pytest.mark.parametrize("fields", [["customer", "price"], ["price", "products.price"], ["products.name", "products.price"], ["products"]])
def test_pruned_current_orders_equal_the_full_ones(spark, odd_dir, fields):
    full = Cu.current_orders(spark, odd_dir)
    pruned = Cu.current_orders(spark, odd_dir, fields)
    cols = [c for c in pruned.columns if c != "products"]
    assert spark_rows(pruned.select(*cols)) == spark_rows(full.select(*cols))
    if "products" in pruned.columns:
        names = pruned.schema["products"].dataType.elementType.names
        proj = F.transform("products", lambda p: F.struct(*[p[n].alias(n) for n in names]))
        assert spark_rows(pruned.select("order_id", "products")) == spark_rows(full.select("order_id", proj.alias("products")))


def test_product_revenue_and_customer_summary_brute_force(spark, sf001):
    import math
    orders = Cu.current_orders(spark, sf001).collect()
    rev, cust = {}, {}
    for o in orders:
        seen = set()
        for p in o["products"]:
            e = rev.setdefault(p["name"], [0, set(), 0.0])
            e[0] += 1
            e[1].add(o["order_id"])
            if not math.isnan(p["price"]):
                e[2] += p["price"]
            seen.add(p["name"])
        c = cust.setdefault(o["customer"], [0, 0.0])
        c[0] += 1
        if not math.isnan(o["price"]):
            c[1] += o["price"]
    got = {r["name"]: r for r in Cu.product_revenue(spark, sf001).collect()}
    assert set(got) == set(rev)
    for k, (n, ids, total) in rev.items():
        assert (got[k]["n_lines"], got[k]["n_orders"]) == (n, len(ids))
        assert abs(got[k]["revenue"] - total) < 1e-6 * max(1.0, abs(total))
    gotc = {r["customer"]: r for r in Cu.customer_order_summary(spark, sf001).collect()}
    assert set(gotc) == set(cust)
    for k, (n, total) in cust.items():
        assert gotc[k]["n_orders"] == n and abs(gotc[k]["total_price"] - total) < 1e-6 * max(1.0, abs(total))


def test_price_mismatch_brute_force(spark, sf001):
    import math
    expected = {}
    for o in Cu.current_orders(spark, sf001).collect():
        total = 0.0
        for p in o["products"]:
            total += p["price"]
        if math.isnan(o["price"]) or math.isnan(total) or abs(o["price"] - total) > 0.005:
            expected[o["order_id"]] = total
    got = {r["order_id"]: r["lines_total"] for r in Cu.order_price_mismatch(spark, sf001).collect()}
    assert set(got) == set(expected)


def _clean_shop_tables(spark, src, dst):
    # made-up clean order tables: every order and line has all required fields
    import datetime as dt
    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    spark.createDataFrame(
        [(1, "acct-1", "Ann", "first", 10.5, t), (2, "acct-2", "Bo", "second", float("nan"), t), (3, "acct-1", "Cy", "", 0.0, t)],
        "order_id bigint, account_key string, customer string, description string, price double, created_at timestamp",
    ).write.parquet(f"{dst}/shop_orders.parquet")
    spark.createDataFrame(
        [(1, 2, "b", 2.0, None), (1, 1, "a", 1.0, 7), (1, 1, "a", 1.0, 7), (3, 1, "z", -1.0, 1123)],
        "order_id bigint, line_no int, name string, price double, uuid int",
    ).write.parquet(f"{dst}/order_products.parquet")
    spark.read.parquet(f"{src}/registry_schemas.parquet").write.parquet(f"{dst}/registry_schemas.parquet")


def test_bare_publish_writes_decodable_bodies_for_clean_tables(spark, sf001, tmp_path):
    from tidewater.plans import common as C
    from tidewater.operators.decode import decode_fixed

    dst = str(tmp_path / "tables")
    _clean_shop_tables(spark, sf001, dst)
    out = P.order_publish_bare(spark, dst)
    assert out.count() == 3
    schema = C.registry(spark, dst).node(2)
    decoded = decode_fixed(out.select("order_id", "value"), "value", schema, "records").collect()
    got = {r["order_id"]: r["records"] for r in decoded}
    assert [tuple(p) for p in got[1][0]["products"]] == [("a", 1.0, 7), ("a", 1.0, 7), ("b", 2.0, None)]
    assert got[2][0]["products"] == [] and got[3][0]["description"] == ""
    assert all(len(v) == 1 for v in got.values())


def test_mixed_publish_quarantines_rows_that_break_the_schema(spark, sf001, tmp_path):
    dst = str(tmp_path / "tables")
    # made-up customers and products: one null email, one id beyond the int range
    spark.createDataFrame(
        [(1, "Ann", "ann@example.invalid", "1 Road"), (2, "Bo", None, "2 Road"), (3_000_000_000, "Cy", "c@x.invalid", "3 Road")],
        "customer_id bigint, customer_name string, customer_email string, customer_address string",
    ).write.parquet(f"{dst}/shop_customers.parquet")
    spark.createDataFrame([(5, "pen", 1.5), (6, "cup", None)], "product_id bigint, product_name string, product_price double").write.parquet(
        f"{dst}/shop_products.parquet"
    )
    spark.read.parquet(f"{sf001}/registry_schemas.parquet").write.parquet(f"{dst}/registry_schemas.parquet")
    out = P.mixed_publish(spark, dst).collect()
    assert sorted((r["record_type"], r["record_id"]) for r in out) == [("customer", 1), ("product", 5)]
    by_type = {r["record_type"]: r for r in out}
    assert bytes(by_type["customer"]["value"])[:6] == b"\x00\x00\x00\x00\x05\x00"
    assert bytes(by_type["product"]["value"])[:6] == b"\x00\x00\x00\x00\x05\x02"


def test_roundtrip_check_names_the_first_differing_field(spark, sf001, tmp_path):
    from tidewater.plans import common as C

    reg = C.registry(spark, sf001)
    _, _, staged = P.framed_orders(spark, sf001, str(tmp_path / "w"))
    sample = staged.orderBy("order_id").limit(3).select("order_id", "value", "source").collect()
    # made-up damage: change one source price, and cut one message short
    rows = [
        (sample[0]["order_id"], bytes(sample[0]["value"]), sample[0]["source"]),
        (sample[1]["order_id"], bytes(sample[1]["value"]),
         sample[1]["source"].asDict(recursive=True) | {"price": (sample[1]["source"]["price"] or 0.0) + 1.0}),
        (sample[2]["order_id"], bytes(sample[2]["value"])[:-3], sample[2]["source"]),
    ]
    df = spark.createDataFrame(rows, staged.select("order_id", "value", "source").schema)
    got = {r["order_id"]: r["field"] for r in P.roundtrip_differences(df, reg, reg.node(2)).collect()}
    assert got == {sample[1]["order_id"]: "price", sample[2]["order_id"]: "message"}
