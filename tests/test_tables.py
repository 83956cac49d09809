"""Snapshot tables and catalog registration."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from starlayer.sources.tables import SnapshotTable, ensure_schemas, register_table


def test_failed_write_leaves_previous_snapshot_readable(spark, scratch):
    table = SnapshotTable(f"{scratch}/t")
    first = table.write(spark, spark.range(5))
    failing = spark.range(5).withColumn(
        "id", F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id"))
    )
    with pytest.raises(Exception):
        table.write(spark, failing)
    assert table.current_path(spark) == first
    assert table.read(spark).count() == 5
    second = table.write(spark, spark.range(7))
    assert second != first and table.read(spark).count() == 7


def test_source_mark_follows_current_snapshot(spark, scratch):
    table = SnapshotTable(f"{scratch}/t")
    assert table.source_mark(spark) is None
    table.write(spark, spark.range(1), source_mark="batch-000000001")
    assert table.source_mark(spark) == "batch-000000001"
    table.write(spark, spark.range(2))
    assert table.source_mark(spark) is None


def test_register_is_idempotent_and_repoints(spark, scratch):
    schema = f"tables_{uuid.uuid4().hex[:8]}"
    ensure_schemas(spark, schema, schema)
    name = f"{schema}.items"
    table = SnapshotTable(f"{scratch}/items")
    v1 = table.write(spark, spark.range(3))
    register_table(spark, name, v1)
    register_table(spark, name, v1)
    assert spark.table(name).count() == 3
    v2 = table.write(spark, spark.range(4))
    register_table(spark, name, v2, repoint=False)
    assert spark.table(name).count() == 3
    register_table(spark, name, v2, repoint=True)
    assert spark.table(name).count() == 4
    v3 = table.write(spark, spark.range(2).withColumn("extra", F.lit("x")))
    register_table(spark, name, v3, repoint=True)
    assert spark.table(name).columns == ["id", "extra"]
    assert spark.table(name).count() == 2
