"""Intermediate tables of the corpus jobs, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import work_dir


class Workspace:
    """A new folder for one run; each staged table cuts the lineage of what follows.

    A staged table is read back from shared storage, so a lost executor costs
    only its own tasks and nothing upstream is computed twice.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = work_dir(spark, job)
        self._n = 0

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return it read back."""
        self._n += 1
        path = f"{self.folder}/{self._n:03d}_{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or the first variant of it that no column of ``df`` uses (case aside)."""
    taken = {c.lower() for c in df.columns}
    name, n = wanted, 0
    while name.lower() in taken:
        n += 1
        name = f"{wanted}_{n}"
    return name
