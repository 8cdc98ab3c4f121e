"""Streaming jobs equal their batch counterparts."""

from pyspark.sql import functions as F

from frames import spark_rows
from tidewater.plans import common as C
from tidewater.plans import log_audit as L


def test_latest_commit_honours_rewinds(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 2)
    # made-up commits: a later commit rewinds partition 0 to an earlier offset
    offsets = spark.createDataFrame(
        [("g", "t", 0, 50, t, None), ("g", "t", 0, 20, t + dt.timedelta(hours=1), "reset"),
         ("g", "t", 1, 5, t, None), ("g", "t", 1, 7, t, None)],
        "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp, metadata string",
    )
    got = {r["partition"]: r["committed_offset"] for r in L.latest_commits(offsets).collect()}
    assert got == {0: 20, 1: 7}


def test_topic_stream_scan_returns_every_row_of_the_topic(spark, sf001):
    streamed = L.topic_stream_scan(spark, sf001, "shop.orders")
    batch = C.order_log(spark, sf001).where(F.col("topic") == "shop.orders")
    assert spark_rows(streamed) == spark_rows(batch.select(*streamed.columns))


def test_each_run_prints_new_dead_letters_and_then_orders(sf001, tmp_path):
    import os
    import subprocess
    import sys

    import tidewater

    # A process of its own, whose output is read. The log arrives in two parts.
    code = f"""
from pyspark.sql import SparkSession
from tidewater.plans import common, ingest
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate()
tables = {str(tmp_path / "tables")!r}
spark.read.parquet({sf001!r} + "/registry_schemas.parquet").write.parquet(tables + "/registry_schemas.parquet")
log = common.order_log(spark, {sf001!r})
for part in (0, 1, None):
    print("run", flush=True)
    if part is not None:
        log.where(f"offset % 2 = {{part}}").coalesce(1).write.mode("append").parquet(tables + "/order_log.parquet")
    ingest.order_stream_ingest(spark, tables, {str(tmp_path / "out")!r}, preview=3)
"""
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300, check=True,
                          env={**os.environ, "PYTHONPATH": os.path.dirname(os.path.dirname(tidewater.__file__))})
    first, second, third = done.stdout.split("run\n")[1:]
    for printed in (first, second):
        rows = [line.split("|")[1].strip() for line in printed.splitlines() if line.startswith("|") and not line.startswith("|zone")]
        assert rows == ["dlq"] * 3 + ["raw"] * 3
    shown = lambda text: {line for line in text.splitlines() if line.startswith(("|raw", "| raw", "|dlq", "| dlq"))}
    assert not shown(first) & shown(second) and not shown(third)
