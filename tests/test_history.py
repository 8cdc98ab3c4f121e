"""Periods of customer records and order lines as of their time, against plain look-ups."""

import pytest
from pyspark.sql import functions as F

from frames import spark_rows
from tidewater.plans import curated, history


def plain_periods(events):
    out = []
    for key in {e["customer_id"] for e in events}:
        mine = sorted((e for e in events if e["customer_id"] == key), key=lambda e: (e["timestamp"], e["partition"], e["offset"]))
        spans, state = [], None
        for e in mine:
            new = (e["customer_name"], e["customer_email"], e["customer_address"]) if e["upsert"] else None
            if new == state:
                continue
            if state is not None:
                spans[-1][-1] = e["timestamp"]
            if new is not None:
                spans.append([*new, e["timestamp"], None])
            state = new
        out += [(key, n, *span) for n, span in enumerate(spans, 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("hot_rows", [1_000_000, 3])
def test_customer_periods_equal_a_plain_walk(spark, request, which, hot_rows):
    events = curated.mixed_events(spark, request.getfixturevalue(which), "customer")
    id_col, fields = curated.ENTITY_SPECS["customer"]
    found = history.periods(events, id_col, fields, hot_rows=hot_rows).collect()
    assert sorted((tuple(r) for r in found), key=repr) == plain_periods([r.asDict() for r in events.collect()])


def test_history_in_two_batches_equals_one(spark, sf001, tmp_path):
    whole = history.customer_history(spark, sf001, str(tmp_path / "one"))
    events = curated.mixed_events(spark, sf001, "customer")
    cut = F.lit("2026-03-05T00:00:00Z").cast("timestamp")
    for batch in (events.where(F.col("timestamp") < cut), events.where(F.col("timestamp") >= cut), events.limit(20)):
        merged = history.merge_customer_events(spark, str(tmp_path / "two"), batch)
    assert spark_rows(history.periods(merged, *curated.ENTITY_SPECS["customer"])) == spark_rows(whole)
    still_open = whole.where("valid_to is null").select("customer_id", "customer_name", "customer_email", "customer_address")
    assert spark_rows(still_open) == spark_rows(curated.customers_upsert(spark, sf001).select(*still_open.columns))


def test_lines_have_the_record_of_their_time(spark, sf001):
    events = [r.asDict() for r in curated.mixed_events(spark, sf001, "product").collect()]
    found = history.order_lines_as_of_catalogue(spark, sf001)
    n = 0
    for r in found.collect():
        past = [e for e in events if e["product_id"] == r["uuid"] and e["timestamp"] <= r["order_time"]]
        last = max(past, key=lambda e: (e["timestamp"], e["partition"], e["offset"]), default={"upsert": False})
        record = (last["product_name"], last["product_price"], last["timestamp"]) if last["upsert"] else (None, None, None)
        assert (r["catalogue_name"], r["catalogue_price"], r["valid_from"]) == record
        n += last["upsert"]
    assert n and found.count() == curated.current_orders(spark, sf001).select(F.explode("products")).count()


def test_hot_products_are_merged_in_slices(spark):
    # made-up lines and catalogue events; most belong to one product, and many share a time
    lines = spark.range(400).selectExpr("id as order_id", "if(id % 9 = 0, null, if(id % 5 = 0, 2, 1)) as uuid", "timestamp_seconds(id * 37 % 100) as order_time")
    events = spark.range(60).selectExpr("if(id % 7 = 0, 2, 1) as product_id", "timestamp_seconds(5 + id * 11 % 90) as timestamp", "0 as partition", "id as offset",
                                        "id % 6 != 0 as upsert", "concat('n', id) as product_name", "double(id) as product_price")
    assert spark_rows(history.lines_as_of(lines, events, hot_rows=30)) == spark_rows(history.lines_as_of(lines, events))


def test_a_small_batch_leaves_other_buckets_alone(spark, sf001, tmp_path):
    from tidewater.sources.tables import bucket_folders

    path = str(tmp_path / "customers")
    events = curated.mixed_events(spark, sf001, "customer")
    history.merge_customer_events(spark, path, events)
    before = bucket_folders(spark, path)
    one = events.select(F.min("customer_id")).first()[0]
    history.merge_customer_events(spark, path, events.where(F.col("customer_id") == one).withColumn("offset", F.col("offset") + 10**9))
    after = bucket_folders(spark, path)
    assert len(before) > 2 and sum(before[b] != after[b] for b in before) == 1
