"""Questions about paths on whatever file system a path names (local, HDFS, object stores).

Spark's own Hadoop file-system client answers them on the driver, so the
same code works for every storage the cluster is configured for.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop ``Path`` of ``path`` and the file system it lives on."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = hadoop_path(spark, path)
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    hpath, fs = hadoop_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Every file under ``path`` (recursively) as (path, size, modification time)."""
    hpath, fs = hadoop_path(spark, path)
    it = fs.listFiles(hpath, True)
    out = []
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return out


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when ``path`` does not exist)."""
    hpath, fs = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
