"""Session settings and the shared work folder.

Jobs that write zones, checkpoints or staging tables put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), in a new
sub-folder per run, so that every executor can read what another wrote and a
lost executor's work can be recomputed. Nothing here deletes files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on (UTC session time zone, AQE)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    When the session names none and runs in local mode (tests, a laptop), a
    fresh local folder is set; on a cluster an unset folder is an error,
    because a machine-local path would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tidewater-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tidewater/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Installed packages are importable already; a source checkout is zipped on
    the driver and added with ``addPyFile``, which is how Spark distributes job
    code (like ``--py-files``).
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" not in pkg_dir:
        out = os.path.join(tempfile.mkdtemp(prefix="tidewater-code-"), "tidewater.zip")
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _dirs, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(base, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        sc.addPyFile(out)
    _SHIPPED.add(app)


class session_conf:
    """Set SQL settings for the duration of a block and restore them afterwards.

    Used around writes whose best physical strategy differs from the
    session's defaults; a streaming query started inside the block keeps the
    settings for its whole life, because it runs on a copy of the session's
    settings taken at start.
    """

    def __init__(self, spark: SparkSession, settings: dict[str, str]):
        self.spark = spark
        self.settings = settings
        self.saved: dict[str, str | None] = {}

    def __enter__(self):
        for k, v in self.settings.items():
            self.saved[k] = self.spark.conf.get(k, None)
            self.spark.conf.set(k, v)
        return self

    def __exit__(self, *exc):
        for k, v in self.saved.items():
            if v is None:
                self.spark.conf.unset(k)
            else:
                self.spark.conf.set(k, v)
        return False


def concurrent_writers(spark: SparkSession, n: int) -> session_conf:
    """Let each write task keep ``n`` partition folders open instead of sorting its rows by partition.

    For outputs with a few partition values per task (two zones, a few
    dates) this removes a full per-task sort; a task that meets more values
    falls back to sorting the rest.
    """
    current = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0")
    return session_conf(spark, {"spark.sql.maxConcurrentOutputFileWriters": str(max(n, int(current or 0)))})


def small_parts(spark: SparkSession, scan: str = "32m", shuffled: str = "4m") -> session_conf:
    """Let each task read at most ``scan`` of files or about ``shuffled`` of rebalanced rows, unless the session sets its own limits.

    For rows that grow much in memory. A Parquet row group is never split, so only
    a rebalance holds its limit for every layout of the files; persisted rows keep
    the parts that it makes.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": (scan, ("134217728b", "128MB", "128m")),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": (shuffled, ("67108864b", "64MB", "64m")),
    }
    own = {name: size for name, (size, defaults) in limits.items() if spark.conf.get(name) in defaults}
    return session_conf(spark, own | {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"})


def text_batches(spark: SparkSession, rows: int = 2000, size: str = "4m") -> session_conf:
    """Send about ``size`` and at most ``rows`` rows at a time to a Python worker, unless the session sets its own limits.

    For whole texts: Spark's usual 10,000 rows or 64 MB take hundreds of MB in a worker
    and in its executor.
    """
    limits = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": (str(rows), ("10000",)),
        "spark.sql.execution.arrow.maxBytesPerBatch": (size, ("67108864b", "64MB", "64m")),
    }
    return session_conf(spark, {name: limit for name, (limit, defaults) in limits.items() if spark.conf.get(name) in defaults})
