"""Upsert semantics and quality rules."""

from __future__ import annotations

import pytest

from starlayer.operators import keep_passing, merge_upsert, violation_counts

FACT = "order_id long, customer_key long, product_key long"


def test_merge_keys_plain_vs_null_safe(spark):
    target = spark.createDataFrame([(1, None, 7)], FACT)
    same = spark.createDataFrame([(1, None, 7)], FACT)
    keys = ["order_id", "customer_key", "product_key"]
    assert merge_upsert(target, same, keys).count() == 2
    assert merge_upsert(target, same, keys, null_safe=True).count() == 1


def test_merge_late_key_by_order_id_repairs(spark):
    target = spark.createDataFrame([(1, None, 7)], FACT)
    late = spark.createDataFrame([(1, 5, 7)], FACT)
    keys = ["order_id", "customer_key", "product_key"]
    assert merge_upsert(target, late, keys, null_safe=True).count() == 2
    repaired = merge_upsert(target, late, ["order_id"]).collect()
    assert [tuple(r) for r in repaired] == [(1, 5, 7)]


def test_merge_rejects_duplicate_source_keys(spark):
    target = spark.createDataFrame([(1, None, 7)], FACT)
    twice = spark.createDataFrame([(1, 5, 7), (1, 5, 7)], FACT)
    with pytest.raises(ValueError):
        merge_upsert(target, twice, ["order_id"])


def test_merge_twice_equals_once(spark):
    target = spark.createDataFrame([(1, 1, 1), (2, 2, 2)], FACT)
    source = spark.createDataFrame([(2, 9, 9), (3, 3, 3)], FACT)
    once = merge_upsert(target, source, ["order_id"]).cache()
    twice = merge_upsert(once, source, ["order_id"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [(1, 1, 1), (2, 9, 9), (3, 3, 3)]


RULES = {"rule1": "product_id IS NOT NULL", "rule2": "product_name IS NOT NULL"}


def test_rules_kept_plus_dropped_is_input(spark):
    df = spark.createDataFrame(
        [(1, "a"), (None, "b"), (2, None), (None, None), (3, "c"), (3, "c")], "product_id long, product_name string"
    )
    kept = keep_passing(df, RULES)
    counts = {r.rule: (r.predicate, r.failed_rows) for r in violation_counts(df, RULES).collect()}
    assert kept.count() == 3
    assert counts == {
        "rule1": ("product_id IS NOT NULL", 2),
        "rule2": ("product_name IS NOT NULL", 2),
        "all": ("all rules", 3),
    }
    assert kept.count() + counts["all"][1] == df.count()
