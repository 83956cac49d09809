"""Picking versions of records that arrive more than once.

Landing data re-sends records: a key appears in several loads, changed or not, and a
file may repeat a row exactly. These operators reduce such feeds with partial
(map-side) aggregation, so a frequently re-sent key costs one small aggregate
buffer per task rather than a shuffle of all its rows to one place.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlayer.operators.materialize import stable


def latest_per_key(df: DataFrame, key_cols: Sequence[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``.

    Rows sharing a key and the greatest version must be identical (then any of them
    is the answer). Column order is kept. Uses ``max_by`` over a struct, which Spark
    aggregates partially before the shuffle.
    """
    key_cols = list(key_cols)
    others = [c for c in df.columns if c not in key_cols]
    picked = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*others), F.col(version_col)).alias("__sl_latest")
    )
    return picked.select(*key_cols, "__sl_latest.*").select(*df.columns)


#: So many repeated keys fit into the memory of every task.
_FEW_KEYS = 1_000_000


def assert_one_row_per_key(df: DataFrame, key_cols: Sequence[str], what: str) -> None:
    """Raise ``ValueError`` when two different rows share a key.

    Exact repeats are allowed. Most keys come once, so the keys alone are counted first, and only
    the rows of repeated ones are compared whole, by the least and greatest row of each key.
    """
    key_cols = list(key_cols)
    others = [c for c in df.columns if c not in key_cols]
    if not others:
        return
    repeated = stable(df.groupBy(*key_cols).agg(F.count("*").alias("__sl_n")).where("__sl_n > 1"))
    repeated = repeated.select(*[F.col(c).alias(f"__sl_{i}") for i, c in enumerate(key_cols)])
    found = repeated.count()
    if not found:
        return
    if found <= _FEW_KEYS:
        repeated = F.broadcast(repeated)
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__sl_{i}")) for i, c in enumerate(key_cols)])
    row = F.struct(*others)
    clash = (
        df.join(repeated, same, "left_semi")
        .groupBy(*key_cols)
        .agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
        .where(~F.col("lo").eqNullSafe(F.col("hi")))
        .limit(1)
        .collect()
    )
    if clash:
        keys = {c: clash[0][c] for c in key_cols}
        raise ValueError(f"{what}: two different rows for key {keys}")


def classify_changes(
    df: DataFrame,
    key_cols: Sequence[str],
    load_col: str,
    compare_cols: Sequence[str],
    out_col: str = "change_class",
    labels: tuple[str, str, str] = ("new", "changed", "unchanged"),
) -> DataFrame:
    """One row per distinct (load, key): is the key new, changed or unchanged?

    A key is new when no earlier load holds it, changed when any of ``compare_cols``
    differs (NULL-safe, exact) from its row in its latest earlier load, else
    unchanged. Rows sharing a key and a load must be identical. Returns
    ``[load_col, *key_cols, out_col]``.

    The window is per key over that key's loads, so its size is bounded by the number
    of loads, not by how many rows the key has overall.
    """
    key_cols, compare_cols = list(key_cols), list(compare_cols)
    new_label, changed_label, same_label = labels
    per_load = df.select(load_col, *key_cols, *compare_cols).dropDuplicates([*key_cols, load_col])
    values = F.struct(*compare_cols)
    w = Window.partitionBy(*key_cols).orderBy(load_col)
    prev = F.lag(values).over(w)
    prev_load = F.lag(F.col(load_col)).over(w)
    cls = (
        F.when(prev_load.isNull(), F.lit(new_label))
        .when(~values.eqNullSafe(prev), F.lit(changed_label))
        .otherwise(F.lit(same_label))
    )
    return per_load.select(load_col, *key_cols, cls.alias(out_col))
