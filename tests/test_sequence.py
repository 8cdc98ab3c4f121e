"""Sliced numbering within groups equals a window over each whole group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from frames import spark_rows
from tidewater.operators.sequence import number_in_groups


def test_slices_with_ties_in_the_leading_column_match_a_window(spark):
    # made-up rows: group 1 is hot and has many equal leading values; group 2 is small
    rows = [(1, i // 7, i % 5, float(i)) for i in range(700)] + [(2, i, 0, float(-i)) for i in range(5)]
    df = spark.createDataFrame(rows, "g int, t long, s int, v double")
    got = number_in_groups(df, ["g"], F.col("t"), ["t", "s", "v"], rn_col="rn", prev_cols={"prev_v": "v"},
                           slices=9, hot_rows=50)
    w = Window.partitionBy("g").orderBy("t", "s", "v")
    expected = df.withColumn("rn", F.row_number().over(w).cast("bigint")).withColumn("prev_v", F.lag("v").over(w))
    assert spark_rows(got.select("g", "t", "s", "v", "rn", "prev_v")) == spark_rows(expected.select("g", "t", "s", "v", "rn", "prev_v"))


def test_numbering_continues_after_a_start(spark):
    df = spark.createDataFrame([(1, i) for i in range(20)], "g int, k long")
    start = spark.createDataFrame([(1, 100)], "g int, next long")
    got = number_in_groups(df, ["g"], F.col("k"), ["k"], start=start, start_col="next", slices=4, hot_rows=5)
    assert sorted((r["k"], r["rn"]) for r in got.collect()) == [(i, 101 + i) for i in range(20)]


def test_empty_input(spark):
    df = spark.createDataFrame([], "g int, k long")
    assert number_in_groups(df, ["g"], F.col("k"), ["k"]).count() == 0


def test_last_event_per_id_decides_between_upsert_and_delete(spark):
    import datetime as dt

    from tidewater.plans.curated import latest_entities

    t = dt.datetime(2026, 3, 2)
    h = dt.timedelta(hours=1)
    # made-up customer events: (id, timestamp, partition, offset, upsert, name, email, address)
    events = [
        (1, t, 0, 1, True, "a", "a@x.invalid", "1 Road"),
        (1, t + h, 0, 2, False, None, None, None),          # deleted later
        (2, t + h, 0, 3, False, None, None, None),
        (2, t + 2 * h, 1, 0, True, "b", "b@x.invalid", "2 Road"),  # re-created after a delete
        (3, t, 0, 4, True, "c-old", "c@x.invalid", "3 Road"),
        (3, t, 1, 5, True, "c-new", "c@x.invalid", "3 Road"),      # same time: larger partition wins
    ]
    df = spark.createDataFrame(
        events,
        "customer_id int, timestamp timestamp, partition int, offset bigint, upsert boolean, "
        "customer_name string, customer_email string, customer_address string",
    )
    got = {r["customer_id"]: (r["upsert"], r["customer_name"]) for r in latest_entities(df, "customer").collect()}
    assert got == {1: (False, None), 2: (True, "b"), 3: (True, "c-new")}


def test_zone_summary_rounds_half_away_from_zero_and_skips_non_finite_prices(spark):
    from tidewater.plans.ingest import zone_summary

    # made-up zone rows: two messages in the raw zone, one dead letter, one message repeated
    rows = [
        ("raw", "t", 0, 1, 0.125), ("raw", "t", 0, 1, -0.125), ("raw", "t", 0, 2, float("nan")),
        ("raw", "t", 0, 2, float("inf")), ("raw", "t", 0, 2, 10.0), ("dlq", "t", 0, 3, None), ("dlq", "t", 0, 3, None),
    ]
    df = spark.createDataFrame(rows, "zone string, topic string, partition int, offset bigint, price double")
    got = {r["zone"]: (r["n_messages"], r["n_rows"], r["revenue_cents"]) for r in zone_summary(df).collect()}
    assert got == {"raw": (2, 5, 13 - 13 + 1000), "dlq": (1, 2, 0)}
