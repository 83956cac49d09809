"""Dimension lookups: swap natural keys for surrogate keys, and point-in-time joins.

No join here forces a broadcast. Dimensions grow with the data, so the planner
decides at run time from measured sizes (adaptive execution converts a join to a
broadcast when the built side is small, and splits skewed partitions of the fact
side when one key, such as a guest account, holds a large share of the rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_key(
    facts: DataFrame,
    dimension: DataFrame,
    natural_col: str,
    dim_natural_col: str,
    dim_key_col: str,
    out_col: str,
) -> DataFrame:
    """Add ``out_col`` = the dimension key whose natural key equals ``natural_col``.

    A left join on one column: every fact row stays, with NULL when the natural key is
    NULL or unknown. The dimension must hold each natural key at most once.

    Rows without a natural key can't match. A second join key spreads them over the
    partitions, which would otherwise all meet in one.
    """
    dim = dimension.select(
        F.col(dim_natural_col).alias("__sl_nat"), F.col(dim_key_col).alias(out_col), F.lit(0).alias("__sl_zero")
    )
    spread = F.when(F.col(natural_col).isNull(), F.hash(*facts.columns)).otherwise(0)
    spread_facts = facts.withColumn("__sl_spread", spread)
    same = (F.col(natural_col) == F.col("__sl_nat")) & (F.col("__sl_spread") == F.col("__sl_zero"))
    return spread_facts.join(dim, same, "left").drop("__sl_nat", "__sl_spread", "__sl_zero")


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    fact_key_col: str,
    fact_time_col: str,
    version_key_col: str,
    valid_from_col: str = "valid_from",
    valid_to_col: str = "valid_to",
    select: dict[str, str] | None = None,
) -> DataFrame:
    """Attach the version valid at each fact's time: equal key and
    ``valid_from <= time < valid_to`` (NULL ``valid_to`` is open).

    Versions of a key must not overlap, so at most one matches and the fact count is
    kept. ``select`` maps version columns to output names; they are NULL when nothing
    matches. The join is an equi-join on the key with a range condition, so it runs
    as a hash or sort-merge join, never as a cross product.
    """
    select = select or {}
    v = versions.select(
        F.col(version_key_col).alias("__sl_vk"),
        F.col(valid_from_col).alias("__sl_vf"),
        F.col(valid_to_col).alias("__sl_vt"),
        *[F.col(src).alias(dst) for src, dst in select.items()],
    )
    cond = (
        (facts[fact_key_col] == v["__sl_vk"])
        & (v["__sl_vf"] <= facts[fact_time_col])
        & (v["__sl_vt"].isNull() | (facts[fact_time_col] < v["__sl_vt"]))
    )
    return facts.join(v, cond, "left").drop("__sl_vk", "__sl_vf", "__sl_vt")
