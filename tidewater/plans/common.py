"""Shared inputs of the jobs: table paths, the registry and the order schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources import files
from tidewater.sources.log import read_log
from tidewater.sources.registry import Registry, load_registry

# Registry ids of the order payload versions: v1 lacks the products' uuid field.
ORDERS_V1_ID = 1
ORDERS_V2_ID = 2
# Registry ids of the customer-or-product feed: the union and its two records.
CUSTOMER_ID = 3
PRODUCT_ID = 4
ALL_TYPES_ID = 5


def table(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def order_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_log(spark, table(sf_dir, "order_log"))


def mixed_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_log(spark, table(sf_dir, "mixed_log"))


def both_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return order_log(spark, sf_dir).unionByName(mixed_log(spark, sf_dir))


def registry(spark: SparkSession, sf_dir: str) -> Registry:
    return load_registry(spark, table(sf_dir, "registry_schemas"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))


def finite(c: Column | str) -> Column:
    """True for a number that is neither NaN nor infinite (and not null)."""
    x = F.col(c) if isinstance(c, str) else c
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def utc_instant(text: str) -> Column:
    """A timestamp literal read as UTC wall-clock time (``2026-03-05 00:00:00``)."""
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    return files.exists(spark, path)
