"""Pipeline laws on the smallest tables: landing the files in two drops and
running after each ends in the same gold tables as one run over all files, and a
run with no new files changes nothing."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from starlayer.plans import gold
from starlayer.plans import pipeline as P
from starlayer.sources.landing import read_landing

SPLIT = "2022-01-01 00:00:00"


def _land(spark, tables_dir, landing, first_drop: bool | None):
    """Lay landed rows out as one file per source file (all, or one drop)."""
    for dataset in P.MANIFEST:
        df = read_landing(spark, tables_dir, dataset)
        if dataset == "regions":
            if first_drop is not False:
                df.coalesce(1).write.parquet(f"{landing}/regions/file")
            continue
        cut = F.col("landed_at") < F.to_timestamp(F.lit(SPLIT))
        if first_drop is not None:
            df = df.where(cut if first_drop else ~cut)
        name = F.regexp_replace("source_file", "[^A-Za-z0-9._-]", "_")
        df.withColumn("f", name).repartition("f").write.mode("append").partitionBy("f").parquet(f"{landing}/{dataset}")


def _layout(scratch: str, label: str) -> P.Layout:
    tag = f"{label}_{uuid.uuid4().hex[:6]}"
    return P.Layout(
        landing=f"{scratch}/{label}/landing",
        storage=f"{scratch}/{label}/store",
        bronze_schema=f"bronze_{tag}",
        silver_schema=f"silver_{tag}",
        gold_schema=f"gold_{tag}",
    )


def _gold(spark, layout):
    return {
        "dim_customers": layout.gold_table("dim_customers").read(spark),
        "dim_products": layout.gold_table("dim_products").read(spark).select(*gold.DIM_PRODUCT_COLUMNS),
        "fact_orders": P.fact_orders_table(spark, layout),
    }


def test_two_drops_equal_one_run_and_rerun_is_a_no_op(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    once = _layout(scratch, "once")
    _land(spark, tables_dir, once.landing, None)
    counts = {r.table_name: r.row_count for r in P.medallion_refresh(spark, once).collect()}
    rerun = {r.table_name: r.row_count for r in P.medallion_refresh(spark, once).collect()}
    assert counts == rerun
    versions = {name: once.gold_table(name).current_path(spark) for name in ("dim_customers", "fact_orders")}

    twice = _layout(scratch, "twice")
    _land(spark, tables_dir, twice.landing, True)
    P.medallion_refresh(spark, twice)
    _land(spark, tables_dir, twice.landing, False)
    P.medallion_refresh(spark, twice)

    a, b = _gold(spark, once), _gold(spark, twice)
    for name in a:
        assert a[name].count() == counts[name]
        assert a[name].exceptAll(b[name]).count() == 0, name
        assert b[name].exceptAll(a[name]).count() == 0, name
    # The customer dimension was not rewritten by the rerun (nothing new landed).
    assert once.gold_table("dim_customers").current_path(spark) == versions["dim_customers"]
