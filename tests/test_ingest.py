"""Ingest laws: zones, stream versus batch, restart, retries, idempotency, date partitions."""

import pytest
from pyspark.sql import functions as F

from frames import spark_rows
from tidewater.operators.routing import ingest_transform
from tidewater.plans import common as C
from tidewater.plans import ingest as I
from tidewater.session import session_conf


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_batch_ingest_laws(spark, request, which):
    sf001 = request.getfixturevalue(which)
    zones = I.order_batch_ingest(spark, sf001)
    assert zones.columns == ["zone", "key", "partition", "offset", "topic", "timestamp", "avro_value",
                             "order_id", "customer", "description", "price", "products"]
    log = C.order_log(spark, sf001)
    # every input row reaches exactly one zone: per position, rows come from one zone only
    per_position = zones.groupBy("topic", "partition", "offset").agg(F.count_distinct("zone").alias("z"))
    assert per_position.where("z != 1").count() == 0
    assert per_position.count() == log.select("topic", "partition", "offset").distinct().count()
    # a dead-lettered message gives one row per copy of it in the log
    copies = log.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
    dlq = zones.where("zone = 'dlq'").groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("n"))
    assert dlq.join(copies, ["topic", "partition", "offset"]).where("n != copies").count() == 0
    assert zones.where("zone = 'raw' and order_id is null").count() == 0
    assert zones.where("zone = 'dlq' and (order_id is not null or customer is not null)").count() == 0


def test_stream_equals_batch(spark, sf001):
    batch = I.order_batch_ingest(spark, sf001)
    stream = I.order_stream_ingest(spark, sf001)
    assert spark_rows(stream) == spark_rows(batch)


def test_restart_resume_equals_one_run(spark, sf001):
    resumed = I.ingest_restart_resume(spark, sf001)
    assert spark_rows(resumed) == spark_rows(I.order_batch_ingest(spark, sf001))


def test_zone_summary_matches_stored_zones(spark, sf001):
    summary = {r["zone"]: r for r in I.ingest_zone_summary(spark, sf001).collect()}
    zones = I.order_batch_ingest(spark, sf001)
    raw = zones.where("zone = 'raw'")
    assert summary["raw"]["n_rows"] == raw.count()
    assert summary["dlq"]["n_rows"] == zones.where("zone = 'dlq'").count()
    assert summary["dlq"]["revenue_cents"] == 0
    prices = [r["price"] for r in raw.select("price").collect()]
    import math
    expected = sum(int(math.floor(abs(p) * 100 + 0.5)) * (1 if p >= 0 else -1)
                   for p in prices if not (math.isnan(p) or math.isinf(p)))
    assert summary["raw"]["revenue_cents"] == expected


def test_zone_scan_reads_back_one_zone(spark, sf001):
    raw = I.zone_scan(spark, sf001, "raw")
    dlq = I.zone_scan(spark, sf001, "dlq")
    zones = I.order_batch_ingest(spark, sf001)
    assert spark_rows(raw) == spark_rows(zones.where("zone = 'raw'").drop("zone"))
    assert spark_rows(dlq) == spark_rows(zones.where("zone = 'dlq'").drop("zone"))


def test_partitioned_raw_zone_prunes_by_date(spark, sf001):
    rows = I.partitioned_raw_zone(spark, sf001)
    raw = I.order_batch_ingest(spark, sf001).where("zone = 'raw'").drop("zone")
    assert rows.count() == raw.count()
    day = rows.select("event_date").first()["event_date"]
    one = rows.where(F.col("event_date") == F.lit(day))
    assert one.where(F.to_date("timestamp") != F.col("event_date")).count() == 0
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_retry_between_zone_writes_duplicates_raw_rows_only(spark, sf001):
    stored = I.ingest_retry_duplicates(spark, sf001)
    assert stored.where("zone = 'dlq' and copies > 1").count() == 0
    assert stored.where("zone = 'raw' and copies = 2").count() > 0
    late = stored.where("zone = 'raw' and timestamp < timestamp'2026-03-05 00:00:00' and copies > 1")
    assert late.count() == 0


def test_idempotent_ingest_is_stable_under_reruns(spark, sf001, tmp_path):
    reg = C.registry(spark, sf001)
    log = C.order_log(spark, sf001)
    rows = ingest_transform(log, reg.node(2), with_index=True)
    root = str(tmp_path / "zones")
    first = spark_rows(I.idempotent_merge(spark, root, rows))
    again = spark_rows(I.idempotent_merge(spark, root, rows))
    assert first == again
    keys = I.idempotent_merge(spark, root, rows).groupBy("topic", "partition", "offset", "order_index").count()
    assert keys.where("count > 1").count() == 0


def test_validated_ingest_keeps_bytes_and_reasons(spark, sf001):
    rows = I.validated_ingest(spark, sf001)
    assert rows.where("zone = 'dlq' and error is null and order_index is not null").count() == 0
    assert rows.where("zone = 'raw' and error is not null").count() == 0
    log = C.order_log(spark, sf001)
    joined = rows.join(log.select("topic", "partition", "offset", F.col("value").alias("original")).distinct(),
                       ["topic", "partition", "offset"])
    assert joined.where("not (value <=> original)").count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_reconciliation_finds_every_message_in_one_zone(spark, request, which):
    sf001 = request.getfixturevalue(which)
    rows = I.ingest_reconciliation(spark, sf001).collect()
    log = C.order_log(spark, sf001)
    assert sum(r["n_messages"] for r in rows) == log.select("topic", "partition", "offset").distinct().count()
    for r in rows:
        assert r["in_both_zones"] == 0 and r["missing"] == 0 and r["unknown"] == 0
        assert r["raw_messages"] + r["dlq_messages"] == r["n_messages"]


def test_reconciliation_reports_missing_and_doubled_messages(spark):
    import datetime as dt
    ts = dt.datetime(2026, 3, 2)
    # made-up positions: offset 1 never stored, offset 2 stored in both zones
    log = spark.createDataFrame([("t", 0, 0), ("t", 0, 1), ("t", 0, 2)], "topic string, partition int, offset bigint")
    zones = spark.createDataFrame(
        [("raw", "t", 0, 0), ("raw", "t", 0, 2), ("dlq", "t", 0, 2)], "zone string, topic string, partition int, offset bigint"
    )
    r = I.reconcile_zones(log, zones).collect()[0]
    assert (r["n_messages"], r["missing"], r["in_both_zones"], r["raw_messages"], r["dlq_messages"]) == (3, 1, 1, 2, 1)


def test_idempotent_merge_of_overlapping_batches_equals_one_run(spark, sf001, tmp_path):
    reg = C.registry(spark, sf001)
    rows = ingest_transform(C.order_log(spark, sf001), reg.node(2), with_index=True)
    early = rows.where(F.col("timestamp") < F.lit("2026-03-05T00:00:00Z").cast("timestamp"))
    once = spark_rows(I.idempotent_merge(spark, str(tmp_path / "once"), rows).select(*I.IDEMPOTENT_COLUMNS))
    I.idempotent_merge(spark, str(tmp_path / "twice"), early, "early")
    twice = spark_rows(I.idempotent_merge(spark, str(tmp_path / "twice"), rows, "all").select(*I.IDEMPOTENT_COLUMNS))
    assert once == twice


def test_a_batch_opens_only_batches_with_its_offsets(spark, tmp_path):
    from tidewater.sources.batches import batch_folders, offset_ranges

    rows = lambda low, high: spark.range(low, high).selectExpr("'raw' as zone", "'t' as topic", "1 as partition", "id as offset", "0 as order_index")
    for n in range(4):
        I.idempotent_merge(spark, str(tmp_path), rows(100 * n, 100 * n + 100), f"b{n}")
    assert [f.split("/")[-2] for f in batch_folders(spark, str(tmp_path), within=offset_ranges(rows(150, 210)))] == ["batch=b1", "batch=b2"]
    assert I.idempotent_merge(spark, str(tmp_path), rows(350, 420), "b4").count() == 420
    assert spark.read.parquet(str(tmp_path / "batch=b4")).count() == 20


def test_a_retried_batch_replaces_what_it_stored(spark, sf001, tmp_path):
    reg = C.registry(spark, sf001)
    rows = ingest_transform(C.order_log(spark, sf001), reg.node(2), with_index=True)
    root = str(tmp_path / "zones")
    whole = spark_rows(I.idempotent_merge(spark, str(tmp_path / "once"), rows))
    # One order per message only, then a dead letter for every message: neither may stay.
    I.idempotent_merge(spark, root, rows.where("order_index = 0"))
    I.idempotent_merge(spark, root, rows.withColumn("zone", F.lit("dlq")))
    # An attempt that died before it was complete.
    rows.limit(20).write.partitionBy("zone").parquet(f"{root}/batch=0/attempt=000003")
    assert spark_rows(I.idempotent_merge(spark, root, rows)) == whole


def test_replays_leave_every_message_in_one_zone(spark, sf001, tmp_path):
    reg, root = C.registry(spark, sf001), str(tmp_path)
    log = C.order_log(spark, sf001)
    messages = log.select("topic", "partition", "offset", "key", "value", "timestamp").distinct()
    I.validated_rows(messages, reg).write.partitionBy("zone").parquet(f"{root}/zones")
    before = I.current_zones(spark, root).where("zone = 'dlq'").count()
    moved = [I.replay_zones(spark, root, reg, reg.node(2)).where("zone = 'raw'").count() for _ in range(2)]
    assert moved[0] > 0 and moved[1] == 0
    zones = I.current_zones(spark, root)
    assert zones.where("zone = 'dlq'").count() < before
    for r in I.reconcile_zones(log, zones).collect():
        assert r["in_both_zones"] == 0 and r["missing"] == 0


def test_zone_summary_survives_prices_beyond_bigint(spark):
    # made-up rows: a misaligned decode can give any price
    zoned = spark.createDataFrame([("raw", "t", 0, 0, 1e300), ("raw", "t", 0, 1, 2.5)], "zone string, topic string, partition int, offset long, price double")
    assert {r.zone: r.revenue_cents for r in I.zone_summary(zoned).collect()} == {"raw": 250, "dlq": 0}


def test_dlq_replay_moves_messages_once_the_registry_knows_their_schema(spark, sf001):
    from tidewater.sources.registry import Registry, registry_rows

    full = C.registry(spark, sf001)
    # a registry missing the older orders schema, as before it was registered
    partial = Registry(registry_rows(spark.read.parquet(f"{sf001}/registry_schemas.parquet").where("schema_id != 1")))
    messages = C.order_log(spark, sf001).select("topic", "partition", "offset", "key", "value", "timestamp").distinct()
    first = I.validated_rows(messages, partial)
    stuck = first.where("zone = 'dlq' and error = 'unknown_schema' and schema_id = 1")
    n_stuck = stuck.select("topic", "partition", "offset").distinct().count()
    assert n_stuck > 0
    replayed = I.replay_dead_letters(first.where("zone = 'dlq'"), full)
    moved = replayed.where("replay = 'header'").select("topic", "partition", "offset").distinct()
    assert moved.count() == n_stuck
    assert replayed.where("zone = 'raw' and schema_id = 1").where(F.exists("products", lambda p: p["uuid"] != 1123)).count() == 0


def test_payload_can_be_left_out_of_raw_rows(spark, sf001):
    reg = C.registry(spark, sf001)
    slim = ingest_transform(C.order_log(spark, sf001), reg.node(2), keep_payload=False)
    full = ingest_transform(C.order_log(spark, sf001), reg.node(2))
    assert slim.where("zone = 'raw' and avro_value is not null").count() == 0
    assert spark_rows(slim.where("zone = 'dlq'")) == spark_rows(full.where("zone = 'dlq'"))
    assert spark_rows(slim.drop("avro_value")) == spark_rows(full.drop("avro_value"))


def test_daily_summary_keeps_one_sketch_per_day_and_topic(spark, sf001):
    plan = I.daily_ingest_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct(" in line]
    assert sketches and not any("offset#" in line.partition("functions=")[0] for line in sketches)


def test_a_larger_log_is_decoded_in_more_parts(spark, sf001, tmp_path, monkeypatch):
    # One file with one row group, which a scan can't divide.
    C.order_log(spark, sf001).coalesce(1).write.parquet(f"{tmp_path}/tables/order_log.parquet")
    spark.read.parquet(f"{sf001}/registry_schemas.parquet").write.parquet(f"{tmp_path}/tables/registry_schemas.parquet")
    monkeypatch.setattr(I, "work_dir", lambda spark, job: f"{tmp_path}/work")
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    with session_conf(spark, small):
        stored = spark_rows(I.ingest_retry_duplicates(spark, f"{tmp_path}/tables"))
    # Three writes of the raw zone, each with more files than the session has cores.
    assert len(list((tmp_path / "work/raw").glob("*.parquet"))) > 3 * spark.sparkContext.defaultParallelism
    monkeypatch.undo()
    assert stored == spark_rows(I.ingest_retry_duplicates(spark, sf001))


def test_idempotent_ingest_shuffles_messages_once(spark, sf001, monkeypatch):
    plans, write = [], I.write_batch

    def record(rows, *where):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, *where)

    monkeypatch.setattr(I, "write_batch", record)
    stored = I.idempotent_ingest(spark, sf001)
    assert [plan.count("Exchange ") for plan in plans] == [1]
    assert stored.count() == stored.dropDuplicates(I.IDEMPOTENT_KEY).count()
