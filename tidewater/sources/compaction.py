"""Few large files instead of many small ones, for a zone partitioned by date.

A continuous ingest appends small files to ``<zone>/event_date=<day>``. A compaction
writes their rows anew under ``<zone>/_compacted/run-<n>`` and then
``<zone>/_manifest/version=<n>``, which says which files it replaced and by what.
The manifest switches all dates at once: a run that fails before it leaves nothing
that readers see. Replaced files stay until their owner removes them. Files that
an ingest appends later are read beside the compacted ones.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import concurrent_writers
from tidewater.sources import files
from tidewater.sources.tables import current_version

DATE = "event_date"
COMPACTED, MANIFEST = "_compacted", "_manifest"
# Each file that compactions made or replaced, and whether it counts.
MANIFEST_SCHEMA = "file string, live boolean"


def live_files(spark: SparkSession, zone: str) -> dict[str, tuple[str, int]]:
    """The files that hold the zone's rows, by their path below ``zone``: date and size. Only names pass through the driver."""
    n = current_version(spark, f"{zone}/{MANIFEST}")
    known = {} if n is None else {r["file"]: r["live"] for r in spark.read.schema(MANIFEST_SCHEMA).parquet(f"{zone}/{MANIFEST}/version={n}").collect()}
    found = {}
    for path, size, _ in files.list_files(spark, zone):
        name = re.search(rf"(?:{COMPACTED}/run-\d+/)?{DATE}=([^/]+)/[^/_.][^/]*$", path)
        if name and known.get(name[0], not name[0].startswith(COMPACTED)):
            found[name[0]] = (name[1], size)
    return found


def read_files(spark: SparkSession, zone: str, names) -> DataFrame:
    """The rows of some of a zone's files, with their date as a partition column, so that filters on it prune files."""
    by_base = defaultdict(list)
    for name in sorted(names):
        by_base[f"{zone}/{name.partition(DATE)[0]}".rstrip("/")].append(f"{zone}/{name}")
    out = None
    for base, paths in by_base.items():
        rows = spark.read.option("basePath", base).parquet(*paths)
        out = rows if out is None else out.unionByName(rows)
    return out


def compact(spark: SparkSession, zone: str, target_bytes: int) -> int:
    """Rewrite each date's small files into as few of about ``target_bytes`` as they fill; returns how many were replaced.

    A file is small below half the target. A date is left alone where no small
    file is new since its last compaction, or where the number of files wouldn't
    fall, so running again at once changes nothing.
    """
    small = defaultdict(dict)
    for name, (day, size) in live_files(spark, zone).items():
        if size < target_bytes / 2:
            small[day][name] = size
    slots = {day: -(-sum(names.values()) // target_bytes) for day, names in small.items()}
    slots = {day: n for day, n in slots.items() if n < len(small[day]) and any(not name.startswith(COMPACTED) for name in small[day])}
    if not slots:
        return 0
    replaced = [name for day in slots for name in small[day]]
    used = [int(d.removeprefix("run-")) for d in files.list_dirs(spark, f"{zone}/{COMPACTED}") if d.startswith("run-")]
    run = f"{COMPACTED}/run-{max(used, default=-1) + 1}"
    # Each new file has a task of its own: the dates take consecutive numbers.
    first = dict(zip(slots, accumulate(slots.values(), initial=0)))
    of_date = lambda numbers: F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])[F.col(DATE).cast("string")]
    slot = of_date(first) + F.pmod(F.xxhash64("topic", "partition", "offset"), of_date(slots))
    rows = read_files(spark, zone, replaced)
    with concurrent_writers(spark, 1):
        rows.repartitionById(sum(slots.values()), slot.cast("int")).write.partitionBy(DATE).parquet(f"{zone}/{run}")

    n = current_version(spark, f"{zone}/{MANIFEST}")
    made = [re.search(rf"{DATE}=[^/]+/[^/]+$", path)[0] for path, _, _ in files.list_files(spark, f"{zone}/{run}") if path.endswith(".parquet")]
    named = spark.createDataFrame([(name, False) for name in replaced] + [(f"{run}/{name}", True) for name in made], MANIFEST_SCHEMA)
    if n is not None:
        before = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{zone}/{MANIFEST}/version={n}")
        named = before.join(named.select("file"), "file", "left_anti").unionByName(named)
    named.coalesce(1).write.parquet(f"{zone}/{MANIFEST}/version={0 if n is None else n + 1}")
    return len(replaced)
