"""Row numbers and previous values within groups, without one task per group.

``row_number`` and ``lag`` over ``Window.partitionBy(group)`` put each group in
one task; a group holding a large share of the rows (one hot key) would make
that task as large as the share. Here every group larger than ``hot_rows`` is
cut into slices at approximate quantiles of a numeric leading order column,
each slice is numbered in its own task, and two small tables carry what
crosses slice boundaries: the rows in earlier slices (the numbering base) and
the last row of the previous slice (the previous value). Rows with the same
leading value always share a slice, so slices follow the full order. Slices
depend only on the data, so a recomputed task numbers its rows the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Up to so many rows of a side table are broadcast; a longer one is joined by a shuffle.
MAX_BROADCAST_ROWS = 100_000


def _side(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= MAX_BROADCAST_ROWS else table


def slice_groups(df: DataFrame, group_cols: list[str], lead: Column, slices: int, hot_rows: int) -> tuple[DataFrame, DataFrame, int]:
    """Add ``_lead`` and ``_slice``, a number that rises with ``lead`` within groups of more than ``hot_rows`` rows.

    Also returns the keys of these groups, and how many they are.
    """
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_group_rows"))
    hot = sizes.where(F.col("_group_rows") > F.lit(hot_rows)).select(*group_cols)
    n_hot = hot.count()
    leading = df.withColumn("_lead", lead)
    if not n_hot:
        return leading.withColumn("_slice", F.lit(0)), hot, 0
    bounds = (
        leading.join(_side(hot, n_hot), group_cols, "left_semi")
        .groupBy(*group_cols)
        .agg(F.percentile_approx("_lead", [i / slices for i in range(1, slices)], 10_000).alias("_bounds"))
    )
    sliced = leading.join(_side(bounds, n_hot), group_cols, "left").withColumn(
        "_slice", F.coalesce(F.size(F.filter("_bounds", lambda b: b < F.col("_lead"))), F.lit(0))
    ).drop("_bounds")
    return sliced, hot, n_hot


def number_in_groups(
    df: DataFrame,
    group_cols: list[str],
    lead: Column,
    order_cols: list[str],
    rn_col: str = "rn",
    prev_cols: dict[str, str] | None = None,
    start: DataFrame | None = None,
    start_col: str = "next",
    slices: int = 64,
    hot_rows: int = 1_000_000,
) -> DataFrame:
    """Add ``rn_col`` (1, 2, ... per group in ``order_cols`` order) and previous values.

    ``lead`` is a numeric expression that orders like the first order column
    (for example ``unix_micros(timestamp)``). ``prev_cols`` maps an output
    name to a column whose value on the previous row of the group it takes
    (null on the first row). ``start`` (group columns and ``start_col``) adds
    a per-group base to the numbering.
    """
    prev_cols = prev_cols or {}
    sliced, hot, n_hot = slice_groups(df, group_cols, lead, slices, hot_rows)
    keys = [*group_cols, "_slice"]
    within = Window.partitionBy(*keys).orderBy(*order_cols)
    numbered = sliced.withColumn("_local", F.row_number().over(within))
    for out, src in prev_cols.items():
        numbered = numbered.withColumn(f"_lag_{out}", F.lag(src).over(within))

    # What crosses slice boundaries, for sliced groups only (small: hot groups x slices).
    if n_hot:
        last_fields = [F.col(c) for c in order_cols] + [F.col(src).alias(f"_v_{out}") for out, src in prev_cols.items()]
        slice_stats = sliced.join(_side(hot, n_hot), group_cols, "left_semi").groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"), F.max(F.struct(*last_fields)).alias("_last")
        )
        earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        prev_slice = Window.partitionBy(*group_cols).orderBy("_slice")
        boundary = slice_stats.select(
            *keys,
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"),
            *[F.lag(F.col(f"_last._v_{out}")).over(prev_slice).alias(f"_edge_{out}") for out in prev_cols],
        )
        numbered = numbered.join(_side(boundary, n_hot * slices), keys, "left")
    else:
        numbered = numbered.withColumn("_base", F.lit(0).cast("bigint"))
        for out in prev_cols:
            numbered = numbered.withColumn(f"_edge_{out}", F.lit(None))
    if start is not None:
        numbered = numbered.join(_side(start, start.count()), group_cols, "left").withColumn(
            "_base", F.coalesce("_base", F.lit(0)) + F.coalesce(F.col(start_col), F.lit(0))
        ).drop(start_col)
    out = numbered.withColumn(rn_col, (F.coalesce("_base", F.lit(0)) + F.col("_local")).cast("bigint"))
    for name in prev_cols:
        first_in_slice = F.col("_local") == 1
        out = out.withColumn(
            name,
            F.when(first_in_slice, F.col(f"_edge_{name}")).otherwise(F.col(f"_lag_{name}")).cast(df.schema[prev_cols[name]].dataType),
        )
    drop = ["_lead", "_slice", "_local", "_base"] + [f"_lag_{n}" for n in prev_cols] + [f"_edge_{n}" for n in prev_cols]
    return out.drop(*drop)


def as_of(
    rows: DataFrame, events: DataFrame, key: str, time: str, event_order: list[str], values: list[str],
    out_col: str = "event", slices: int = 64, hot_rows: int = 1_000_000,
) -> DataFrame:
    """Add to each row the last event of its key at or before its time, as a struct of ``time`` and ``values``.

    Both sides have ``key`` and the timestamp ``time``; ``event_order`` decides
    between events of one time. Rows and events are merged in time order and the
    last event is carried forward, so nothing is compared pair by pair. Hot keys
    are merged in time slices, each starting with the last event of those before
    it. Rows without a key or an earlier event get null.
    """
    fields = F.struct(time, *event_order, *values)
    keyed = rows.where(F.col(key).isNotNull())
    both = keyed.select(key, time, F.struct(*rows.columns).alias("_row")).unionByName(
        events.select(key, time, fields.alias("_event")), allowMissingColumns=True)
    sliced, hot, n_hot = slice_groups(both, [key], F.unix_micros(time), slices, hot_rows)
    # Of one time, events come first.
    so_far = Window.partitionBy(key, "_slice").orderBy(time, F.col("_row").isNotNull(), "_event").rowsBetween(Window.unboundedPreceding, 0)
    merged = sliced.withColumn("_last", F.last("_event", ignorenulls=True).over(so_far))
    if n_hot:
        newest = sliced.join(_side(hot, n_hot), key, "left_semi").groupBy(key, "_slice").agg(F.max("_event").alias("_newest"))
        earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        carried = newest.select(key, "_slice", F.max("_newest").over(earlier).alias("_carried"))
        merged = merged.join(_side(carried, n_hot * slices), [key, "_slice"], "left").withColumn("_last", F.coalesce("_last", "_carried"))
    found = merged.where(F.col("_row").isNotNull()).select(
        "_row.*", F.when(F.col("_last").isNotNull(), F.struct(*[F.col(f"_last.{c}").alias(c) for c in (time, *values)])).alias(out_col))
    return found.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)
