"""Filters and projections reach the Parquet scan."""

from pyspark.sql import functions as F

from frames import spark_rows
from tidewater.plans import consume, curated
from tidewater.plans import ingest as I
from tidewater.plans import log_audit as L
from tidewater.sources.log import read_log


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_projection_reach_the_scan(spark, sf001):
    df = read_log(spark, f"{sf001}/order_log.parquet", topics=["shop.orders"]).select("topic", "offset")
    plan = _plan(df)
    assert "EqualTo(topic,shop.orders)" in plan
    assert "ReadSchema: struct<topic:string,offset:bigint>" in plan


def test_topic_replay_with_an_offset_bound(spark, sf001):
    got = L.topic_replay(spark, sf001, "shop.orders", end_offset=40)
    log = spark.read.parquet(f"{sf001}/order_log.parquet")
    expected = log.where((F.col("topic") == "shop.orders") & (F.col("offset") < 40)).select(
        "key", "value", "partition", "offset", "timestamp"
    ).distinct()
    assert spark_rows(got) == spark_rows(expected)
    assert "LessThan(offset,40)" in _plan(got)


def test_key_partition_spread_finds_a_key_in_two_partitions(spark, tmp_path):
    import datetime as dt

    from tidewater.sources.log import ENVELOPE

    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # made-up log rows: key a sits in partitions 0 and 1, key b in 0 only, one repeated row
    rows = [(b"a", b"v", "t", 0, 0, t, 0), (b"a", b"v", "t", 1, 0, t, 0), (b"a", b"v", "t", 1, 0, t, 0),
            (b"b", b"v", "t", 0, 1, t, 0), (None, b"v", "t", 1, 1, t, 0)]
    d = tmp_path / "tables"
    spark.createDataFrame(rows, ENVELOPE).write.parquet(str(d / "order_log.parquet"))
    spark.createDataFrame([], ENVELOPE).write.parquet(str(d / "mixed_log.parquet"))
    got = [(bytes(r["key"]), r["n_partitions"], r["n_messages"], r["min_partition"], r["max_partition"])
           for r in L.key_partition_spread(spark, str(d)).collect()]
    assert got == [(b"a", 2, 2, 0, 1)]


def test_reports_do_not_shuffle_message_bytes(spark, sf001):
    for report in (consume.account_activity, consume.decode_error_summary, curated.customer_order_summary, I.daily_ingest_summary):
        shuffles = [line for line in _plan(report(spark, sf001)).splitlines() if "Exchange hashpartitioning" in line]
        assert shuffles and not any("value#" in line for line in shuffles)


def test_a_topic_condition_reaches_the_scan_before_decoding(spark, sf001):
    orders = consume.consume_orders(spark, sf001, only=F.col("topic") == "shop.orders")
    assert "EqualTo(topic,shop.orders)" in _plan(orders)
    everything = consume.consume_orders(spark, sf001).where("topic = 'shop.orders'")
    assert spark_rows(orders) == spark_rows(everything)
