"""Curated tables and reports over the current version of each record.

Orders are re-sent with new prices and descriptions; customers and products
are updated and deleted (tombstones) on the mixed topic. The winner per id is
the version with the greatest log position in time order, computed as a keyed
maximum over a struct whose leading fields are that order. A maximum combines
map-side and merges associatively, so hot ids cost one partial row per task
and merging batch by batch equals merging everything at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import envelope as E
from tidewater.plans import common as C
from tidewater.operators.sequence import number_in_groups
from tidewater.plans.consume import decode_mixed, decoded_orders
from tidewater.session import work_dir
from tidewater.sources.tables import merge_into

ORDER_VERSION_FIELDS = ["timestamp", "topic", "partition", "offset", "order_index"]
ORDER_VALUE_FIELDS = ["customer", "description", "price", "products"]
UPSERT_COLUMNS = [
    "order_id", "customer", "description", "price", "products",
    "topic", "partition", "offset", "timestamp", "n_versions",
]


def _value_fields(df: DataFrame) -> list[str]:
    return [c for c in ORDER_VALUE_FIELDS if c in df.columns]


def order_versions(orders: DataFrame) -> DataFrame:
    """Decoded order rows as merge input: one version each."""
    return orders.select(
        "order_id", *_value_fields(orders), *ORDER_VERSION_FIELDS, F.lit(1).cast("bigint").alias("n_versions")
    )


def latest_orders(versions: DataFrame) -> DataFrame:
    """One row per order_id: the winning version's fields and position, and the number of versions."""
    values = _value_fields(versions)
    agg = versions.groupBy("order_id").agg(
        F.max(F.struct(*ORDER_VERSION_FIELDS, *values)).alias("w"),
        F.sum("n_versions").cast("bigint").alias("n_versions"),
    )
    return agg.select(
        "order_id", *[F.col(f"w.{c}").alias(c) for c in values + ORDER_VERSION_FIELDS], "n_versions"
    )


def merge_orders(spark: SparkSession, table_path: str, orders: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Merge decoded orders into the curated orders table: later revisions replace earlier ones.

    With a ``batch_id`` a repeated batch changes nothing, so its versions are counted once.
    """
    return merge_into(spark, table_path, order_versions(orders), latest_orders, "order_id", batch_id)


def current_orders(spark: SparkSession, sf_dir: str, fields: list[str] | None = None) -> DataFrame:
    """The winning version of every order id; ``fields`` decodes only the order fields the caller reads."""
    return latest_orders(order_versions(decoded_orders(spark, sf_dir, fields=fields)))


def orders_upsert(spark: SparkSession, sf_dir: str, table_path: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Merge the log's decoded orders into the curated table at ``table_path`` (a new one by default), keyed by order id."""
    path = table_path or f"{work_dir(spark, 'orders_upsert')}/orders"
    return merge_orders(spark, path, decoded_orders(spark, sf_dir), batch_id).select(*UPSERT_COLUMNS)


def product_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line revenue, lines and orders per product name over the current version of every order."""
    lines = current_orders(spark, sf_dir, ["products.name", "products.price"]).select(
        "order_id", F.explode("products").alias("p")
    )
    price = F.col("p.price")
    return lines.groupBy(F.col("p.name").alias("name")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("order_id").alias("n_orders"),
        F.coalesce(F.sum(F.when(~F.isnan(price), price)), F.lit(0.0)).alias("revenue"),
    )


def customer_order_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders and spend per customer name over the current version of every order."""
    price = F.col("price")
    return current_orders(spark, sf_dir, ["customer", "price"]).groupBy("customer").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum(F.when(~F.isnan(price), price)), F.lit(0.0)).alias("total_price"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def order_price_mismatch(spark: SparkSession, sf_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Current orders whose price is NaN or differs from the sum of their product prices."""
    orders = current_orders(spark, sf_dir, ["price", "products.price"]).select(
        "order_id", "price",
        F.aggregate("products", F.lit(0.0), lambda acc, p: acc + p["price"]).alias("lines_total"),
    )
    diff = F.col("price") - F.col("lines_total")
    return orders.where(F.isnan("price") | (F.abs(diff) > F.lit(tolerance))).select(
        "order_id", "price", "lines_total", diff.alias("diff")
    )


def order_price_quantiles_approx(spark: SparkSession, sf_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current order prices per topic.

    ``percentile_approx`` keeps a mergeable sketch per group; its rank error is
    at most ``n / accuracy``.
    """
    orders = current_orders(spark, sf_dir, ["price"]).where(~F.isnan("price"))
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy("topic").agg(F.count(F.lit(1)).alias("n_orders"), q.alias("q")).select(
        "topic", "n_orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def revision_history(orders: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """Decoded order rows numbered per order id in log order, with the previous revision's price.

    An order id re-sent very often (a producer stuck on id 0) is numbered in
    time slices rather than in one task.
    """
    numbered = number_in_groups(
        orders.select("order_id", *ORDER_VERSION_FIELDS, "price", "description"),
        ["order_id"], F.unix_micros("timestamp"), ORDER_VERSION_FIELDS,
        rn_col="revision", prev_cols={"prev_price": "price"}, hot_rows=hot_rows,
    )
    return (
        numbered.withColumn("revision", F.col("revision").cast("int"))
        .withColumn("price_changed", F.col("prev_price").isNotNull() & (F.col("prev_price") != F.col("price")))
        .select(
            "order_id", "revision", "topic", "partition", "offset", "order_index", "timestamp",
            "price", "prev_price", "price_changed", "description",
        )
    )


def order_revision_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of each order id seen in the log, numbered in log order, with the previous price.

    The decoded versions are staged once as a narrow table, because the
    numbering first measures the groups and then numbers them; both passes
    read the staged table instead of decoding the log twice.
    """
    staged = f"{work_dir(spark, 'order_revision_history')}/versions"
    decoded_orders(spark, sf_dir, ["price", "description"]).select(
        "order_id", *ORDER_VERSION_FIELDS, "price", "description"
    ).write.mode("errorifexists").parquet(staged)
    return revision_history(spark.read.parquet(staged))


# ------------------------------------------------------------- customers and products

ENTITY_SPECS = {
    "customer": ("customer_id", ["customer_name", "customer_email", "customer_address"]),
    "product": ("product_id", ["product_name", "product_price"]),
}


def entity_events(mixed: DataFrame, entity: str) -> DataFrame:
    """Upserts and deletes of one record type from decoded mixed-topic messages.

    Messages keyed ``<entity><digits>`` count: a decoded record of that type
    upserts its own id, a null value deletes the id in the key, anything else
    is ignored.
    """
    id_col, fields = ENTITY_SPECS[entity]
    keyed = mixed.where(F.col("key").rlike(rf"^{entity}[0-9]+\z"))
    upsert = (F.col("error").isNull()) & (F.col("record_type") == entity)
    delete = F.col("error") == E.TOMBSTONE
    key_id = F.regexp_replace("key", f"^{entity}", "").try_cast("int")
    return keyed.where(upsert | delete).select(
        F.when(upsert, F.col(id_col)).otherwise(key_id).alias(id_col),
        "timestamp", "partition", "offset",
        upsert.alias("upsert"),
        *[F.when(upsert, F.col(f)).alias(f) for f in fields],
    ).where(F.col(id_col).isNotNull())


def latest_entities(events: DataFrame, entity: str) -> DataFrame:
    """Last event per id by (timestamp, partition, offset), deletes kept as markers."""
    id_col, fields = ENTITY_SPECS[entity]
    agg = events.groupBy(id_col).agg(F.max(F.struct("timestamp", "partition", "offset", "upsert", *fields)).alias("w"))
    return agg.select(id_col, *[F.col(f"w.{c}").alias(c) for c in ["timestamp", "partition", "offset", "upsert", *fields]])


def mixed_events(spark: SparkSession, sf_dir: str, entity: str) -> DataFrame:
    """The upserts and deletes of one record type on the mixed topic."""
    return entity_events(decode_mixed(C.mixed_log(spark, sf_dir), C.registry(spark, sf_dir)), entity)


def entity_upsert(spark: SparkSession, sf_dir: str, entity: str, table_path: str | None) -> DataFrame:
    id_col, fields = ENTITY_SPECS[entity]
    path = table_path or f"{work_dir(spark, entity + 's_upsert')}/{entity}s"
    table = merge_into(spark, path, mixed_events(spark, sf_dir, entity), lambda rows: latest_entities(rows, entity), id_col)
    return table.where("upsert").select(id_col, *fields, "partition", "offset", "timestamp")


def customers_upsert(spark: SparkSession, sf_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the mixed topic into the customer table at ``table_path`` (a new one by default): records replace, tombstones delete."""
    return entity_upsert(spark, sf_dir, "customer", table_path)


def products_upsert(spark: SparkSession, sf_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the mixed topic into the product table at ``table_path`` (a new one by default): records replace, tombstones delete."""
    return entity_upsert(spark, sf_dir, "product", table_path)


def current_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The product catalogue as the mixed topic has it now (last event per id, deleted ids left out)."""
    return latest_entities(mixed_events(spark, sf_dir, "product"), "product").where("upsert").select("product_id", "product_name", "product_price")


def line_catalog_check(spark: SparkSession, sf_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Product lines of current orders whose uuid names no current product, or whose name or price differs.

    The lines are joined to the catalogue on the product id. A few ids (the
    default 1123, a best seller) carry a large share of the lines; the join is
    left to adaptive execution, which broadcasts the catalogue when its
    measured size allows and otherwise splits skewed partitions of the lines.
    """
    lines = (
        current_orders(spark, sf_dir, ["products"])
        .select("order_id", F.posexplode("products").alias("line_index", "line"))
        .select(
            "order_id", "line_index", F.col("line.uuid").alias("uuid"),
            F.col("line.name").alias("name"), F.col("line.price").alias("price"),
        )
        .where(F.col("uuid").isNotNull())
    )
    catalog = current_products(spark, sf_dir)
    joined = lines.join(catalog, lines["uuid"] == catalog["product_id"], "left")
    problem = (
        F.when(F.col("product_id").isNull(), F.lit("unknown_product"))
        .when(~F.col("name").eqNullSafe(F.col("product_name")), F.lit("name_differs"))
        .when(~(F.abs(F.col("price") - F.col("product_price")) <= F.lit(tolerance)), F.lit("price_differs"))
    )
    return joined.select(
        "order_id", "line_index", "uuid", "name", "price",
        F.col("product_name").alias("catalog_name"), F.col("product_price").alias("catalog_price"),
        problem.alias("problem"),
    ).where(F.col("problem").isNotNull())
