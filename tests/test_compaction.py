"""Compaction of the raw zone."""

import pytest
from pyspark.sql import functions as F

from frames import spark_rows
from tidewater.plans import common, ingest
from tidewater.sources import compaction


def zone_rows(spark, zone):
    return spark_rows(compaction.read_files(spark, zone, compaction.live_files(spark, zone)))


def test_rows_stay_and_files_get_fewer(spark, sf001, tmp_path, monkeypatch):
    zone = str(tmp_path / "raw")
    log, reg = common.order_log(spark, sf001), common.registry(spark, sf001)
    for n in range(3):
        ingest.append_raw_dates(spark, log.where(F.col("offset") % 4 == n), reg, zone)
    rows, before = zone_rows(spark, zone), compaction.live_files(spark, zone)

    def fail(*_):
        raise RuntimeError("the run ends before its manifest")

    with monkeypatch.context() as patched:
        patched.setattr(compaction, "current_version", lambda spark, path: None if not (tmp_path / "raw" / "_compacted").exists() else fail())
        with pytest.raises(RuntimeError):
            compaction.compact(spark, zone, 1 << 20)
    assert compaction.live_files(spark, zone) == before

    assert compaction.compact(spark, zone, 1 << 20) == len(before)
    after = compaction.live_files(spark, zone)
    assert len(after) < len(before) and {day for day, _ in after.values()} == {day for day, _ in before.values()}
    assert zone_rows(spark, zone) == rows
    assert compaction.compact(spark, zone, 1 << 20) == 0

    # A later batch is read beside the compacted files, and compacted with them.
    ingest.append_raw_dates(spark, log.where(F.col("offset") % 4 == 3), reg, zone)
    rows = zone_rows(spark, zone)
    assert len(rows) == ingest.partitioned_raw_zone(spark, sf001).count()
    assert compaction.compact(spark, zone, 1 << 20) > 0 and zone_rows(spark, zone) == rows
    assert len(compaction.live_files(spark, zone)) == len(after)


def test_files_near_the_target_stay(spark, sf001):
    for r in ingest.raw_zone_compaction(spark, sf001, target_bytes=40_000, batches=2).collect():
        assert 0 < r["n_files_after"] <= r["n_files_before"] and r["n_orders"] <= r["n_rows"]


def test_each_new_file_has_its_own_task(spark, sf001, tmp_path):
    zone = str(tmp_path / "raw")
    log, reg = common.order_log(spark, sf001), common.registry(spark, sf001)
    for n in range(4):
        ingest.append_raw_dates(spark, log.where(F.col("offset") % 4 == n), reg, zone)
    rows, before = zone_rows(spark, zone), compaction.live_files(spark, zone)
    target = max(size for _, size in before.values()) * 2 + 2
    compaction.compact(spark, zone, target)
    after = compaction.live_files(spark, zone)
    tasks = [name.rpartition("/")[2].split("-")[1] for name in after]
    assert len(set(tasks)) == len(tasks) > len({day for day, _ in after.values()})
    assert zone_rows(spark, zone) == rows
