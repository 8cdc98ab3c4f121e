"""What held when: periods of customer records, and order lines with the catalogue of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.sequence import as_of, number_in_groups
from tidewater.plans.curated import ENTITY_SPECS, current_orders, mixed_events
from tidewater.session import work_dir
from tidewater.sources.tables import merge_into

POSITION = ["timestamp", "partition", "offset"]


def lines_as_of(lines: DataFrame, events: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """Order lines (``uuid``, ``order_time``, ...) with the catalogue record that held at their time.

    ``events`` are the upserts and deletes of products. The record's name, price
    and time are null where the product has no event until then, or a delete is
    the last.
    """
    catalogue = events.withColumnsRenamed({"product_id": "uuid", "timestamp": "order_time"})
    found = as_of(lines, catalogue, "uuid", "order_time", ["partition", "offset"], ["upsert", "product_name", "product_price"],
                  out_col="held", hot_rows=hot_rows)
    held = lambda field: F.when(F.col("held.upsert"), F.col(f"held.{field}"))
    return found.select(*lines.columns, held("product_name").alias("catalogue_name"), held("product_price").alias("catalogue_price"),
                        held("order_time").alias("valid_from"))


def order_lines_as_of_catalogue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every product line of the current orders with the catalogue record that held when the order was sent."""
    lines = current_orders(spark, sf_dir, ["products"]).select(
        "order_id", F.col("timestamp").alias("order_time"), F.posexplode("products").alias("line_index", "line")
    ).select("order_id", "line_index", "order_time", "line.name", "line.price", "line.uuid")
    staged = f"{work_dir(spark, 'order_lines_as_of_catalogue')}/lines"
    lines.write.parquet(staged)
    return lines_as_of(spark.read.parquet(staged), mixed_events(spark, sf_dir, "product"))


def periods(events: DataFrame, id_col: str, fields: list[str], hot_rows: int = 1_000_000) -> DataFrame:
    """The periods in which each record held, from its upserts and deletes: id, version, fields, valid_from, valid_to.

    A record opens a period unless one with the same fields is open. The next
    record with other fields, or a delete, closes it; ``valid_to`` is null while it
    is open. Records that change very often are worked on in time slices.
    """
    state = F.when(F.col("upsert"), F.struct(*fields))
    lead = F.unix_micros("timestamp")
    seen = number_in_groups(events.select(id_col, *POSITION, state.alias("state")), [id_col], lead, POSITION,
                            prev_cols={"before": "state"}, hot_rows=hot_rows)
    turns = seen.where(~F.col("state").eqNullSafe(F.col("before"))).select(
        id_col, *POSITION, F.when(F.col("state").isNotNull(), F.struct(*POSITION, "state")).alias("opened"))
    # A turn closes the period that the one before it opened; the last turn leaves its own open.
    closed = number_in_groups(turns, [id_col], lead, POSITION, prev_cols={"last": "opened"}, hot_rows=hot_rows)
    closed = closed.where(F.col("last").isNotNull()).select(id_col, F.col("last").alias("p"), F.col("timestamp").alias("valid_to"))
    newest = turns.groupBy(id_col).agg(F.max(F.struct(*POSITION, "opened")).alias("newest"))
    still = newest.where(F.col("newest.opened").isNotNull()).select(id_col, F.col("newest.opened").alias("p"), F.lit(None).cast("timestamp").alias("valid_to"))
    spans = closed.unionByName(still).select(id_col, "p.*", "valid_to")
    numbered = number_in_groups(spans, [id_col], lead, POSITION, rn_col="version", hot_rows=hot_rows)
    return numbered.select(id_col, F.col("version").cast("int").alias("version"), "state.*", F.col("timestamp").alias("valid_from"), "valid_to")


def merge_customer_events(spark: SparkSession, table_path: str, events: DataFrame) -> DataFrame:
    """Add customer events to the history at ``table_path``; returns all of its events.

    The history keeps every event once, by its position, as a late one may split a
    period or close it earlier. Only buckets with new events are rewritten.
    """
    return merge_into(spark, table_path, events, lambda rows: rows.dropDuplicates(["customer_id", *POSITION]), "customer_id")


def customer_history(spark: SparkSession, sf_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the mixed topic into the customer history at ``table_path`` (a new one by default); returns every period of every customer."""
    path = table_path or f"{work_dir(spark, 'customer_history')}/events"
    id_col, fields = ENTITY_SPECS["customer"]
    return periods(merge_customer_events(spark, path, mixed_events(spark, sf_dir, "customer")), id_col, fields)
