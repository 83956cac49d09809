"""Files that land late, again or old, and runs that stopped midway, lose and double
nothing. All landed rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starlayer.plans import pipeline as P

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
STAMP = pa.timestamp("us", tz="UTC")


def _layout(scratch) -> P.Layout:
    tag = uuid.uuid4().hex[:8]
    schemas = {f"{layer}_schema": f"{layer}_{tag}" for layer in ("bronze", "silver", "gold")}
    return P.Layout(landing=f"{scratch}/landing", storage=f"{scratch}/store", **schemas)


def _write(layout, dataset, name, columns, landed, age_days=0):
    folder = f"{layout.landing}/{dataset}"
    os.makedirs(folder, exist_ok=True)
    n = len(next(iter(columns.values())))
    columns |= {"source_file": pa.array([name] * n), "landed_at": pa.array([DAY + dt.timedelta(days=landed)] * n, STAMP)}
    pq.write_table(pa.table(columns), f"{folder}/{name}.parquet")
    then = time.time() - 86400 * age_days
    os.utime(f"{folder}/{name}.parquet", (then, then))


def _customers(layout, name, ids, landed, age_days=0):
    text = lambda value: pa.array([value] * len(ids))
    columns = {"customer_id": pa.array(ids, pa.int64()), "first_name": text("A"), "last_name": text(name)}
    columns |= {"email": text("a@b.example"), "segment": text("consumer"), "region_id": pa.array([1] * len(ids), pa.int64())}
    _write(layout, "customers", name, columns, landed, age_days)


def _orders(layout, name, amounts, landed, age_days=0):
    n = len(amounts)
    columns = {
        "order_id": pa.array([o for o, _ in amounts], pa.int64()),
        "customer_id": pa.array([1] * n, pa.int64()),
        "product_id": pa.array([1] * n, pa.int64()),
        "order_date": pa.array(["2024-01-01"] * n),
        "total_amount": pa.array([a for _, a in amounts], pa.float64()),
        "coupon_code": pa.array([None] * n, pa.string()),
    }
    _write(layout, "orders", name, columns, landed, age_days)


def _products(layout):
    columns = {
        "product_id": pa.array([1], pa.int64()),
        "product_name": pa.array(["Cup"]),
        "brand": pa.array(["B"]),
        "price": pa.array([2.5]),
        "category": pa.array(["kitchen"]),
        "changed_at": pa.array([DAY], STAMP),
    }
    _write(layout, "products", "p1", columns, 0)


def _regions(layout):
    os.makedirs(f"{layout.landing}/regions")
    pq.write_table(pa.table({"region_id": pa.array([1], pa.int64()), "region_name": pa.array(["North"])}), f"{layout.landing}/regions/r.parquet")


def _amounts(spark, layout):
    return {r.order_id: r.total_amount for r in P.fact_orders_table(spark, layout).collect()}


def test_late_and_old_files_are_applied_once(spark, scratch):
    layout = _layout(scratch)
    _regions(layout)
    _products(layout)
    _customers(layout, "c1", [1, 2], landed=10)
    _orders(layout, "o1", [(1, 10.0), (2, 20.0)], landed=10)
    _orders(layout, "old", [(3, 30.0)], landed=9, age_days=20)
    P.medallion_refresh(spark, layout)
    assert _amounts(spark, layout) == {1: 10.0, 2: 20.0, 3: 30.0}

    # The next drop has a file of the same landing time, an earlier one, and an old name.
    _customers(layout, "c2", [3], landed=10)
    _customers(layout, "c3", [1, 4], landed=5)
    _orders(layout, "o2", [(4, 40.0)], landed=10)
    _orders(layout, "o3", [(1, 11.0), (5, 50.0)], landed=5)
    _orders(layout, "old", [(3, 30.0)], landed=9, age_days=30)
    P.medallion_refresh(spark, layout)
    assert _amounts(spark, layout) == {1: 10.0, 2: 20.0, 3: 30.0, 4: 40.0, 5: 50.0}
    customers = {r.customer_id: r for r in layout.gold_table("dim_customers").read(spark).collect()}
    assert sorted(customers) == [1, 2, 3, 4]
    assert sorted(r.customer_key for r in customers.values()) == [1, 2, 3, 4]
    assert (customers[1].create_date < customers[1].update_date) and customers[1].full_name == "A c1"
    assert P.bronze_rows(spark, layout, "orders").count() == 6


def test_conflicting_order_rows_are_refused(spark, scratch):
    layout = _layout(scratch)
    _regions(layout)
    _products(layout)
    _customers(layout, "c1", [1], landed=1)
    _orders(layout, "o1", [(1, 10.0)], landed=1)
    P.medallion_refresh(spark, layout)
    _orders(layout, "o2", [(2, 10.0), (2, 99.0)], landed=2)
    with pytest.raises(ValueError, match="two different rows"):
        P.medallion_refresh(spark, layout)
    assert _amounts(spark, layout) == {1: 10.0}


def test_half_written_folders_are_written_again(spark, scratch):
    layout = _layout(scratch)
    _regions(layout)
    _products(layout)
    _customers(layout, "c1", [1], landed=1)
    _orders(layout, "o1", [(1, 10.0)], landed=1)
    # What a stop in the first writes leaves: folders without data.
    os.makedirs(f"{layout.product_changes}/batch-000000000/_temporary")
    os.makedirs(f"{layout.state}/dim_products_changes")
    P.medallion_refresh(spark, layout)
    assert layout.gold_table("dim_products").read(spark).count() == 1
    assert _amounts(spark, layout) == {1: 10.0}


def test_the_audit_finds_damaged_gold_rows(spark, scratch):
    layout = _layout(scratch)
    _regions(layout)
    _products(layout)
    _customers(layout, "c1", [1], landed=1)
    _orders(layout, "o1", [(1, 10.0), (2, 20.0)], landed=1)
    P.medallion_refresh(spark, layout)
    counts = lambda: {r.table_name: tuple(r)[1:] for r in P.audit_gold(spark, layout).collect()}
    assert counts() == {"dim_customers": (1, 1, 0, 0), "dim_products": (1, 1, 0, 0), "fact_orders": (2, 2, 0, 0)}
    fact = layout.gold_table("fact_orders")
    fact.write(spark, fact.read(spark).replace(20.0, 21.0, "total_amount"))
    assert counts()["fact_orders"] == (2, 2, 1, 1)
    differing = layout.gold_table("fact_orders_differences").read(spark).collect()
    assert {(r.total_amount, r.left_copies, r.right_copies) for r in differing} == {(21.0, 1, 0), (20.0, 0, 1)}
