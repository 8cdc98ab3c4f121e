"""Helpers to compare Spark results with reference rows as plain Python values."""

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = [
    "order_log", "mixed_log", "registry_schemas", "reader_offsets",
    "shop_orders", "order_products", "shop_customers", "shop_products",
]


def duck_connection(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def duck(sf_dir: str, sql: str):
    """(column names, rows) of a DuckDB query over the tables of ``sf_dir``."""
    cur = duck_connection(sf_dir).execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return ("~nan",)
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def spark_rows(sdf) -> list[tuple]:
    return normalise(sdf.collect())
