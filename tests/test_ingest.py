"""Incremental ingest: exactly once per file, resumable, schema kept."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starlayer.streaming.ingest import ingest_dataset, read_bronze

SCHEMA = "id long, price double"


def _land(spark, root, name, rows):
    # Made-up landed files for the test.
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{root}/items/{name}")


def test_ingest_once_rerun_and_new_files(spark, scratch):
    landing, bronze, state = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/state"
    _land(spark, landing, "f1", [(1, 1.5), (1, 1.5)])
    first = ingest_dataset(spark, "items", landing, bronze, state)
    assert (first.files, first.rows_added) == (1, 2)
    again = ingest_dataset(spark, "items", landing, bronze, state)
    assert (again.files, again.rows_added) == (0, 0)
    _land(spark, landing, "f2", [(2, 2.5)])
    _land(spark, landing, "f3", [(3, None)])
    more = ingest_dataset(spark, "items", landing, bronze, state)
    assert (more.files, more.rows_added) == (2, 2)
    rows = read_bronze(spark, bronze, state, "items")
    assert sorted((r.id, r.price) for r in rows.collect()) == [(1, 1.5), (1, 1.5), (2, 2.5), (3, None)]
    assert rows.where(F.col("_rescued_data").isNotNull()).count() == 0
    assert rows.columns[:2] == ["id", "price"]


def test_rewritten_file_is_not_read_again(spark, scratch):
    landing, bronze, state = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/state"
    os.makedirs(f"{landing}/items")
    path = f"{landing}/items/drop.parquet"
    # Made-up landed file, then the same file name landing again with other rows.
    pq.write_table(pa.table({"id": pa.array([1], pa.int64()), "price": pa.array([1.5])}), path)
    assert ingest_dataset(spark, "items", landing, bronze, state).rows_added == 1
    pq.write_table(pa.table({"id": pa.array([9, 9], pa.int64()), "price": pa.array([9.5, 9.5])}), path)
    assert ingest_dataset(spark, "items", landing, bronze, state).rows_added == 0
    assert [(r.id, r.price) for r in read_bronze(spark, bronze, state, "items").collect()] == [(1, 1.5)]


@pytest.mark.parametrize("name", ["", "  ", "a/b", ".."])
def test_refuses_bad_dataset_names(spark, scratch, name):
    with pytest.raises(ValueError):
        ingest_dataset(spark, name, f"{scratch}/l", f"{scratch}/b", f"{scratch}/s")


def test_values_that_do_not_fit_are_rescued(spark, scratch):
    landing, bronze, state = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/state"
    os.makedirs(f"{landing}/items")

    def land(name, table):
        # Made-up landed files with drifting schemas.
        pq.write_table(table, f"{landing}/items/{name}.parquet")

    def run():
        return ingest_dataset(spark, "items", landing, bronze, state)

    land("d1", pa.table({"id": pa.array([1], pa.int64()), "price": pa.array([1.5])}))
    assert run().rows_added == 1
    assert run().rows_added == 0
    land("d3", pa.table({"id": pa.array([2, 3], pa.int64()), "price": pa.array(["2.5", "n/a"])}))
    assert run().rows_added == 2
    land("d4", pa.table({"id": pa.array([4], pa.int64()), "colour": pa.array(["red"])}))
    assert run().rows_added == 1
    land("d1", pa.table({"id": pa.array([9], pa.int64()), "price": pa.array([9.5])}))
    assert run().rows_added == 0
    got = sorted((r.id, r.price, r._rescued_data) for r in read_bronze(spark, bronze, state, "items").collect())
    assert got == [
        (1, 1.5, None),
        (2, 2.5, None),
        (3, None, '{"price":"n/a"}'),
        (4, None, '{"colour":"red"}'),
    ]


def _land_drifted(folder):
    """Made-up files of one drop: text prices, fractions of ids, extra and nested columns."""
    os.makedirs(folder, exist_ok=True)
    ids = lambda *values: pa.array(values, pa.int64())
    texts = [" 24.99 ", "12,50", "1e3", "", None, "NaN", "-3"]
    pq.write_table(pa.table({"id": ids(*range(10, 17)), "price": pa.array(texts), "pack": ids(6, *[None] * 6)}), f"{folder}/text.parquet")
    pq.write_table(pa.table({"id": pa.array([2.7, 3.0]), "price": pa.array([1.0, 2.0])}), f"{folder}/fraction.parquet")
    pq.write_table(pa.table({"id": ids(20), "price": pa.array([[1, 2]])}), f"{folder}/nested.parquet")


def test_no_type_stops_the_ingest(spark, scratch):
    landing, bronze, state = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/state"
    _land(spark, landing, "f1", [(1, 1.5)])
    ingest_dataset(spark, "items", landing, bronze, state)
    _land_drifted(f"{landing}/items/drifted")
    assert ingest_dataset(spark, "items", landing, bronze, state).rows_added == 10
    assert ingest_dataset(spark, "items", landing, bronze, state).rows_added == 0
    got = {(r.id, r.price, r._rescued_data) for r in read_bronze(spark, bronze, state, "items").collect()}
    assert got == {
        (1, 1.5, None),
        (10, 24.99, '{"pack":"6"}'),
        (11, None, '{"price":"12,50"}'),
        (12, None, '{"price":"1e3"}'),
        (13, None, '{"price":""}'),
        (14, None, None),
        (15, None, '{"price":"NaN"}'),
        (16, -3.0, None),
        (None, 1.0, '{"id":"2.7"}'),
        (3, 2.0, None),
        (20, None, '{"price":"[1, 2]"}'),
    }


def test_new_columns_extend_the_schema(spark, scratch):
    landing, bronze, state = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/state"
    _land(spark, landing, "f1", [(1, 1.5)])
    ingest_dataset(spark, "items", landing, bronze, state, new_columns=True)
    _land_drifted(f"{landing}/items/drifted")
    ingest_dataset(spark, "items", landing, bronze, state, new_columns=True)
    _land(spark, landing, "f2", [(2, 2.5)])
    ingest_dataset(spark, "items", landing, bronze, state)
    rows = read_bronze(spark, bronze, state, "items")
    assert rows.columns == ["id", "price", "pack", "_rescued_data", "ingest_batch"]
    packs = {r.id: r.pack for r in rows.where("id IN (1, 2, 10, 11)").collect()}
    assert packs == {1: None, 2: None, 10: 6, 11: None}
    assert rows.where("_rescued_data LIKE '%pack%'").isEmpty()
