"""Build message payloads from flat tables.

* :func:`nest_orders` turns an orders table and its lines into one nested order
  per row, lines sorted, with the reason the order cannot be encoded if any.
* :func:`merge_types` puts two record types into one keyed feed as members of
  a union struct (exactly one member set per row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order with ``products`` (lines sorted by line_no, name, price, uuid) and ``quarantine``.

    Lines are aggregated per order before the join, so the join's two sides
    are both keyed by order id and the aggregation's shuffle is reused.
    Lines whose order is absent are ignored. ``quarantine`` names the first
    rule the order breaks: a null customer, description or price, or a line
    with a null name or price.
    """
    per_order = lines.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "name", "price", "uuid"))).alias("_lines")
    )
    joined = orders.join(per_order, "order_id", "left")
    products = F.transform(
        F.coalesce("_lines", F.array()), lambda x: F.struct(x["name"].alias("name"), x["price"].alias("price"), x["uuid"].alias("uuid"))
    )
    bad_name = F.exists(F.coalesce("_lines", F.array()), lambda x: x["name"].isNull())
    bad_price = F.exists(F.coalesce("_lines", F.array()), lambda x: x["price"].isNull())
    reason = (
        F.when(F.col("customer").isNull(), F.lit("null_customer"))
        .when(F.col("description").isNull(), F.lit("null_description"))
        .when(F.col("price").isNull(), F.lit("null_price"))
        .when(bad_name, F.lit("null_line_name"))
        .when(bad_price, F.lit("null_line_price"))
    )
    return joined.withColumn("products", products).withColumn("quarantine", reason).drop("_lines")


def merge_types(first: DataFrame, second: DataFrame, first_col: str, second_col: str, member_col: str = "member") -> DataFrame:
    """Union two feeds whose record is ``first_col`` / ``second_col`` into ``member`` = struct(member0, member1)."""
    a = first.withColumn(member_col, F.struct(F.col(first_col).alias("member0"), F.lit(None).cast(second.schema[second_col].dataType).alias("member1")))
    b = second.withColumn(member_col, F.struct(F.lit(None).cast(first.schema[first_col].dataType).alias("member0"), F.col(second_col).alias("member1")))
    return a.drop(first_col).unionByName(b.drop(second_col), allowMissingColumns=True)
