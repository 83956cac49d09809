"""Upserts on plain Parquet data.

Parquet tables have no ``MERGE``. When keys are unique on both sides, replacing
matched rows and inserting the rest equals keeping the target rows whose key is not
in the source and adding every source row. That is one anti join and one union.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assert_unique_keys(df: DataFrame, key_cols: Sequence[str], what: str = "merge source") -> None:
    """Raise ``ValueError`` when a key appears in more than one row."""
    dup = df.groupBy(*key_cols).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        keys = {c: dup[0][c] for c in key_cols}
        raise ValueError(f"{what}: duplicate key {keys}")


def _key_condition(target: DataFrame, source: DataFrame, key_cols: Sequence[str], null_safe: bool) -> Column:
    cond = F.lit(True)
    for c in key_cols:
        t, s = target[c], source[f"__sl_src_{c}"]
        cond = cond & (t.eqNullSafe(s) if null_safe else (t == s))
    return cond


def merge_upsert(
    target: DataFrame | None,
    source: DataFrame,
    key_cols: Sequence[str],
    null_safe: bool = False,
    check_unique: bool = True,
) -> DataFrame:
    """Rows of ``target`` whose key is not in ``source``, plus every ``source`` row.

    Equivalent to a merge that updates all columns of matched rows and inserts
    unmatched ones, and keeps target-only rows. Both sides must have the same
    columns. With ``null_safe`` NULL keys match each other; otherwise a NULL key never
    matches and such source rows are always inserted. Duplicate source keys raise.
    """
    key_cols = list(key_cols)
    if check_unique:
        assert_unique_keys(source, key_cols)
    if target is None:
        return source
    if sorted(target.columns) != sorted(source.columns):
        raise ValueError(f"merge sides differ: {target.columns} vs {source.columns}")
    src_keys = source.select(*[F.col(c).alias(f"__sl_src_{c}") for c in key_cols])
    kept = target.join(src_keys, _key_condition(target, src_keys, key_cols, null_safe), "left_anti")
    return kept.unionByName(source)
