"""The latest version of an order and the audit of a stored table."""

from __future__ import annotations

from starlayer.plans.gold import latest_orders
from starlayer.plans.pipeline import _audited
from starlayer.sources.tables import SnapshotTable

ORDERS = "order_id LONG, customer_id LONG, product_id LONG, note STRING, landed_at LONG"


def test_only_the_wanted_attributes_of_orders_are_read(spark, scratch):
    rows = [(1, 10, 100, "first", 1), (1, 11, 101, "second", 2), (2, None, 100, "only", 1)]
    spark.createDataFrame(rows, ORDERS).write.parquet(f"{scratch}/orders")
    latest = latest_orders(spark.read.parquet(f"{scratch}/orders"), ["customer_id", "product_id"])
    assert sorted((r.order_id, r.customer_id, r.product_id) for r in latest.collect()) == [(1, 11, 101), (2, None, 100)]
    assert "note" not in latest._jdf.queryExecution().executedPlan().toString()


def test_an_audit_makes_the_rebuilt_rows_once(spark, scratch):
    made = spark.sparkContext.accumulator(0)

    def make(number):
        made.add(1)
        return (number,)

    stored = spark.createDataFrame([(1,), (2,), (2,), (9,)], "id LONG")
    rebuilt = spark.createDataFrame(spark.sparkContext.parallelize([1, 1, 2, 3, 4], 2).map(make), "id LONG")
    assert _audited(spark, stored, rebuilt, SnapshotTable(f"{scratch}/differences")) == (4, 5, 3, 2)
    assert made.value == 5
