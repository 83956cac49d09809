"""Distributed ranking equals Spark's window functions, ties and NULLs included."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starlayer.operators import add_rankings, assign_consecutive_keys, top_with_ties


def test_fixture_ties_and_null(spark):
    df = spark.createDataFrame(
        [(1, 2024, 100.0), (2, 2024, 100.0), (3, 2024, 50.0), (4, 2024, None)],
        "order_id long, year int, total_amount double",
    )
    out = add_rankings(df, ["year"], ["total_amount"], tie_breakers=["order_id"], num_partitions=3)
    got = sorted((r.order_id, r.flag, r.rank_flag, r.row_flag) for r in out.collect())
    assert got == [(1, 1, 1, 1), (2, 1, 1, 2), (3, 2, 3, 3), (4, 3, 4, 4)]


def _random_rows(n: int, seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        year = rnd.choice([2020, 2021, None, 2021, 2021])  # one hot group
        amount = rnd.choice([None, 9.99, 19.99, 19.99, 19.99, 5.0, round(rnd.uniform(0, 50), 2)])
        rows.append((i, year, amount))
    return rows


def test_matches_window_functions(spark):
    df = spark.createDataFrame(_random_rows(3000, 7), "order_id long, year int, total_amount double")
    out = add_rankings(df, ["year"], ["total_amount"], tie_breakers=["order_id"], num_partitions=5)
    w = Window.partitionBy("year").orderBy(F.desc_nulls_last("total_amount"))
    expected = df.select(
        "order_id",
        F.dense_rank().over(w).alias("flag"),
        F.rank().over(w).alias("rank_flag"),
        F.row_number().over(w.orderBy(F.desc_nulls_last("total_amount"), "order_id")).alias("row_flag"),
    )
    got = out.select("order_id", "flag", "rank_flag", "row_flag")
    assert got.count() == 3000
    assert got.exceptAll(expected).count() == 0


def test_value_over_several_partitions(spark):
    """One price holds nearly all rows, so it fills whole partitions and parts of others."""
    rows = [(i, 2021, 19.99 if i % 50 else float(i % 7)) for i in range(2000)] + [(-1, 2022, 19.99), (-2, 2022, None)]
    df = spark.createDataFrame(rows, "order_id long, year int, total_amount double")
    w = Window.partitionBy("year").orderBy(F.desc_nulls_last("total_amount"))
    expected = df.withColumns({"flag": F.dense_rank().over(w), "rank_flag": F.rank().over(w)})
    for parts in (1, 7, 16):
        out = add_rankings(df, ["year"], ["total_amount"], tie_breakers=["order_id"], row_number_col=None, num_partitions=parts)
        assert out.count() == len(rows)
        assert out.exceptAll(expected).isEmpty()


def test_ranges_keep_order_of_close_times(spark):
    """Times that differ by microseconds, text and NULLs in every column, in both directions."""
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", 'b"\\', None]), rnd.choice([None, *range(40)]), rnd.choice(["x", "", None]), i) for i in range(1500)]
    df = spark.createDataFrame(rows, "g string, micros long, name string, id long").withColumn("at", F.timestamp_micros("micros"))
    for down, order in ((True, F.desc_nulls_last), (False, F.asc_nulls_last)):
        w = Window.partitionBy("g").orderBy(order("at"), order("name"))
        numbers = F.row_number().over(w.orderBy(order("at"), order("name"), "id"))
        expected = df.withColumns({"flag": F.dense_rank().over(w), "rank_flag": F.rank().over(w), "row_flag": numbers})
        out = add_rankings(df, ["g"], ["at", "name"], descending=down, tie_breakers=["id"], num_partitions=60)
        assert out.count() == len(rows) and out.exceptAll(expected).isEmpty()


def test_ranking_without_rows(spark):
    df = spark.createDataFrame([], "year int, total_amount double")
    assert add_rankings(df, ["year"], ["total_amount"]).isEmpty()


def test_top_rows_are_cut_before_the_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 3 AS g")
    plan = top_with_ties(df, ["g"], ["id"], 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2 and plan.count("Range (") == 1


def test_top_with_ties_keeps_boundary_ties(spark):
    df = spark.createDataFrame(
        [(1, 2020, 10.0), (2, 2020, 9.0), (3, 2020, 9.0), (4, 2020, 9.0), (5, 2020, 8.0), (6, 2021, None)],
        "order_id long, year int, total_amount double",
    )
    out = top_with_ties(df, ["year"], ["total_amount"], 3, rank_col="rank_flag")
    got = sorted((r.order_id, r.rank_flag) for r in out.collect())
    assert got == [(1, 1), (2, 2), (3, 2), (4, 2), (6, 1)]


def test_consecutive_keys(spark):
    df = spark.createDataFrame([(i * 7 % 101,) for i in range(101)], "k long")
    out = assign_consecutive_keys(df, [F.asc("k")], "key", start_after=10, num_partitions=4)
    got = sorted((r.k, r.key) for r in out.collect())
    assert got == [(k, k + 11) for k in range(101)]
