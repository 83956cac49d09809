"""Tables divided by a column: merges keep the files of untouched parts, and a failed one
leaves the table as it was. All rows are made up."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from starlayer.plans.pipeline import Layout, follow_fact_changes, record_fact_changes
from starlayer.sources.partitioned import PartitionedTable

SCHEMA = "id long, year int, value string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_merge_writes_only_changed_parts(spark, scratch):
    table, schema = PartitionedTable(f"{scratch}/t", "year", near=("id",)), f"parts_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE SCHEMA {schema}")
    merge = lambda rows: table.merge(spark, spark.createDataFrame(rows, SCHEMA), ["id"])
    files = lambda version: {(r.part, r.file) for r in table.files_by_part(spark, version).collect()}
    first = merge([(i, [2020, 2021, 2022, None][i % 4], "a") for i in range(40)])
    table.register(spark, f"{schema}.t")
    # One new row, one that moves from 2021 to 2023, one sent again without effect.
    second = merge([(100, 2020, None), (1, 2023, "moved"), (2, 2022, "a")])
    assert {part for part, _ in files(first) & files(second)} == {2022, None}
    assert {part for part, _ in files(second) - files(first)} == {2020, 2021, 2023}
    wanted = sorted([(i, [2020, 2021, 2022, None][i % 4], "a") for i in range(40) if i != 1] + [(100, 2020, None), (1, 2023, "moved")], key=str)
    assert _rows(table.read(spark)) == wanted
    assert spark.table(f"{schema}.t").count() == 40
    table.register(spark, f"{schema}.t")
    assert _rows(spark.table(f"{schema}.t")) == wanted
    third = merge([(100, 2020, None)])
    assert files(third) == files(second) and table.read(spark, first).count() == 40


def test_a_copy_follows_the_changes(spark, scratch):
    """Three versions of a made-up fact; the copy is stopped, and one change comes twice."""
    schema = f"feed_{uuid.uuid4().hex[:8]}"
    layout = Layout(landing=f"{scratch}/l", storage=f"{scratch}/s", gold_schema=schema)
    spark.sql(f"CREATE SCHEMA {schema}")
    fact, copy = layout.gold_table("fact_orders"), PartitionedTable(f"{scratch}/copy", "year")
    columns = "order_id long, customer_key long, product_key long, order_date timestamp, year int, total_amount double, coupon_code string"
    merge = lambda *rows: fact.merge(spark, spark.createDataFrame([(i, key, None, None, year, 1.0, None) for i, key, year in rows], columns), ["order_id"])
    feed = lambda: sorted(tuple(r) for r in spark.table(f"{schema}.fact_orders_changes").select("fact_version", "order_id", "change_type").collect())
    follow = lambda: follow_fact_changes(spark, f"{schema}.fact_orders_changes", copy, f"{scratch}/state")
    merge((1, None, 2020), (2, 5, 2021), (3, 5, None))
    record_fact_changes(spark, layout)
    follow()
    merge((1, 7, 2020), (2, 5, 2021), (4, 5, 2021))
    merge((1, 7, 2022), (3, 5, None))
    for _ in range(2):
        record_fact_changes(spark, layout)
        follow()
        assert feed() == [(1, 1, "insert"), (1, 2, "insert"), (1, 3, "insert"), (2, 1, "update"), (2, 4, "insert"), (3, 1, "update")]
        assert _rows(copy.read(spark).select(*fact.read(spark).columns)) == _rows(fact.read(spark))
    # A stream that starts anew sends all changes again.
    follow_fact_changes(spark, f"{schema}.fact_orders_changes", copy, f"{scratch}/other-state")
    assert _rows(copy.read(spark).select(*fact.read(spark).columns)) == _rows(fact.read(spark))


def test_a_failed_merge_changes_nothing(spark, scratch):
    table = PartitionedTable(f"{scratch}/t", "year", near=("id",))
    rows = spark.createDataFrame([(1, 2020, "a"), (2, 2021, "b")], SCHEMA)
    version = table.write(spark, rows, source_mark="m")
    broken = rows.withColumn("value", F.when(F.col("id") == 2, F.raise_error(F.lit("stopped"))).otherwise("new"))
    with pytest.raises(Exception, match="stopped"):
        table.merge(spark, broken, ["id"])
    assert table.current_path(spark) == version and table.source_mark(spark) == "m"
    assert _rows(table.read(spark)) == _rows(rows)
