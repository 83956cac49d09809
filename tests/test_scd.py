"""Type-1 and type-2 dimensions on small hand-made loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlayer.operators import assert_one_row_per_key, scd1_apply_loads, scd2_history
from starlayer.sources.tables import SnapshotTable
from starlayer.streaming.changes import run_scd2_stream

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 1, 8)
SCHEMA = "cid string, landed_at timestamp, segment string"


def _apply(target, rows, spark):
    loads = spark.createDataFrame(rows, SCHEMA)
    return scd1_apply_loads(target, loads, "cid", "landed_at", ["segment"], "key", num_partitions=3)


def _rows(df):
    return sorted((r.key, r.cid, r.segment, r.create_date, r.update_date) for r in df.collect())


EXPECTED = [
    (1, "B", "z", T1, T2),
    (2, "C", "x", T1, T2),
    (3, "D", "x", T1, T1),
    (4, "A", "x", T2, T2),
]
DAY1 = [("B", T1, "x"), ("C", T1, "x"), ("D", T1, "x")]
DAY2 = [("A", T2, "x"), ("B", T2, "z"), ("B", T2, "z"), ("C", T2, "x")]


def test_scd1_two_loads(spark):
    first = _apply(None, DAY1, spark).cache()
    second = _apply(first, DAY2, spark)
    assert _rows(second) == EXPECTED


def test_scd1_loads_at_once_equal_load_by_load(spark):
    assert _rows(_apply(None, DAY1 + DAY2, spark)) == EXPECTED


def test_scd1_empty_target_same_as_none(spark):
    empty = _apply(None, DAY1, spark).limit(0)
    assert _rows(_apply(empty, DAY1 + DAY2, spark)) == EXPECTED


def test_scd1_rerun_changes_nothing(spark):
    once = _apply(None, DAY1 + DAY2, spark).cache()
    again = _apply(once, DAY1 + DAY2, spark)
    assert _rows(again) == EXPECTED


def test_scd1_rejects_conflicting_rows_in_one_load(spark):
    with pytest.raises(ValueError):
        _apply(None, [("B", T1, "x"), ("B", T1, "y")], spark)


def _ts(day):
    return dt.datetime(2024, 1, day)


def _history(df):
    return sorted((r.valid_from.day, None if r.valid_to is None else r.valid_to.day, r.price) for r in df.collect())


def test_scd2_late_change_splits_history(spark):
    changes = spark.createDataFrame(
        [(1, _ts(1), 10.0), (1, _ts(3), 10.0), (1, _ts(2), 12.0), (1, _ts(2), 12.0)],
        "pid long, changed_at timestamp, price double",
    )
    hist = scd2_history(changes, ["pid"], "changed_at", ["price"])
    assert _history(hist) == [(1, 2, 10.0), (2, 3, 12.0), (3, None, 10.0)]


def test_scd2_stream_late_replayed_and_conflicting(spark, scratch):
    schema = "pid long, changed_at timestamp, price double"
    source_dir = f"{scratch}/source"
    table = SnapshotTable(f"{scratch}/dim")

    def land(batch, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source_dir}/b{batch}")

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source_dir)
        run_scd2_stream(
            spark, stream, table, f"{scratch}/log", f"{scratch}/checkpoint", ["pid"], "changed_at", ["price"]
        )
        return _history(table.read(spark))

    land(1, [(1, _ts(1), 10.0), (1, _ts(3), 10.0)])
    assert run() == [(1, None, 10.0)]
    land(2, [(1, _ts(2), 12.0)])
    assert run() == [(1, 2, 10.0), (2, 3, 12.0), (3, None, 10.0)]
    land(3, [(1, _ts(2), 12.0)])  # replayed change
    assert run() == [(1, 2, 10.0), (2, 3, 12.0), (3, None, 10.0)]
    land(4, [(1, _ts(4), None)])
    assert run() == [(1, 2, 10.0), (2, 3, 12.0), (3, 4, 10.0), (4, None, None)]
    land(5, [(1, _ts(4), 99.0)])  # conflicts with the change at day 4
    with pytest.raises(Exception):
        run()
    assert _history(table.read(spark)) == [(1, 2, 10.0), (2, 3, 12.0), (3, 4, 10.0), (4, None, None)]
    assert table.read(spark).where(F.col("valid_to").isNull()).count() == 1


def test_scd2_stream_takes_in_corrections(spark, scratch):
    schema = "pid long, changed_at timestamp, price double, landed_at timestamp, resent boolean"
    source_dir, table = f"{scratch}/source", SnapshotTable(f"{scratch}/dim")

    def apply(batch, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source_dir}/b{batch}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source_dir)
        paths = f"{scratch}/log", f"{scratch}/checkpoint"
        run_scd2_stream(spark, stream, table, *paths, ["pid"], "changed_at", ["price"], precedence=["landed_at", "resent"])
        return _history(table.read(spark))

    first = [(1, _ts(1), 10.0, _ts(5), False), (1, _ts(2), 12.0, _ts(5), False), (1, _ts(3), None, _ts(5), False)]
    assert apply(1, first) == [(1, 2, 10.0), (2, 3, 12.0), (3, None, None)]
    # The corrected change no longer differs from the one before it, so its version goes.
    assert apply(2, [(1, _ts(2), 10.0, _ts(6), True)]) == [(1, 3, 10.0), (3, None, None)]
    # An older version that comes late changes nothing, nor does a replay.
    assert apply(3, [(1, _ts(2), 11.0, _ts(4), True), *first]) == [(1, 3, 10.0), (3, None, None)]
    # Of two that landed at once, the one that was sent again holds.
    assert apply(4, [(1, _ts(3), 9.0, _ts(5), True)]) == [(1, 3, 10.0), (3, None, 9.0)]


def test_different_rows_of_one_key_are_found_with_null_keys(spark):
    rows = [(1, None, "a"), (1, None, "a"), (2, 5, None), (3, 5, "b")]
    schema = "id INT, load INT, value STRING"
    assert_one_row_per_key(spark.createDataFrame(rows, schema), ["id", "load"], "rows")  # exact repeats may come
    for other in ((1, None, "b"), (2, 5, "a")):
        with pytest.raises(ValueError, match="two different rows"):
            assert_one_row_per_key(spark.createDataFrame([*rows, other], schema), ["id", "load"], "rows")
