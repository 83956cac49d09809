"""Slowly changing dimensions, type 1 and type 2, as set operations.

Type 1 keeps one row per natural key with its latest attributes, a stable surrogate
key and two audit stamps. Applying several loads at once gives the same table as
applying them one by one in load order, because every rule depends only on each
key's first and last load. That lets a backlog of loads be merged in one pass.

Type 2 keeps one row per version, with a half-open validity interval
``[valid_from, valid_to)``. It is rebuilt from the change log of the affected keys,
which makes late, replayed and re-batched changes give the same history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlayer.operators.keys import assign_consecutive_keys
from starlayer.operators.merge import merge_upsert
from starlayer.operators.versions import assert_one_row_per_key


def scd1_apply_loads(
    target: DataFrame | None,
    loads: DataFrame,
    key_col: str,
    load_col: str,
    attribute_cols: Sequence[str],
    surrogate_col: str,
    created_col: str = "create_date",
    updated_col: str = "update_date",
    num_partitions: int | None = None,
    validate: bool = True,
) -> DataFrame:
    """Merge one or more loads into a type-1 dimension and return the new dimension.

    ``loads`` holds ``key_col``, ``load_col`` (the load's time, used as its as-of
    stamp) and the attributes. A load may not hold two different rows for one key.

    * A key already in ``target`` takes the attributes of its latest incoming load and
      ``updated_col`` = that load's time, unless the target already holds a later
      load for it (so re-running an old load changes nothing). Its surrogate key and
      ``created_col`` never change.
    * A new key gets ``created_col`` = its first incoming load, ``updated_col`` = its
      last, and the next surrogate key: new keys are numbered after the current
      maximum (0 for an empty or absent target) in order of first load, then natural
      key.
    * Keys absent from the loads are kept unchanged; nothing is deleted.

    ``validate`` runs the check for conflicting rows (one extra aggregation job);
    read-only derivations over data known to be consistent may skip it.
    """
    attribute_cols = list(attribute_cols)
    rows = loads.select(key_col, load_col, *attribute_cols)
    if validate:
        assert_one_row_per_key(rows, [key_col, load_col], "dimension load")
    per_key = rows.groupBy(key_col).agg(
        F.min(load_col).alias("__sl_first"),
        F.max_by(F.struct(load_col, *attribute_cols), F.col(load_col)).alias("__sl_last"),
    )
    incoming = per_key.select(key_col, "__sl_first", "__sl_last.*")
    out_cols = [surrogate_col, key_col, *attribute_cols, created_col, updated_col]

    if target is None:
        known = None
        max_key = 0
        fresh = incoming
    else:
        max_key = target.agg(F.max(surrogate_col)).first()[0] or 0
        known = target.select(
            F.col(key_col).alias("__sl_k"),
            F.col(surrogate_col).alias("__sl_sk"),
            F.col(created_col).alias("__sl_created"),
            F.col(updated_col).alias("__sl_updated"),
            *[F.col(c).alias(f"__sl_old_{c}") for c in attribute_cols],
        )
        joined = incoming.join(known, incoming[key_col] == known["__sl_k"], "left")
        fresh = joined.where(F.col("__sl_sk").isNull()).select(*incoming.columns)
        # A load that arrives late can only show that the key is older than it seemed.
        newer = F.col(load_col) >= F.col("__sl_updated")
        updates = joined.where(
            F.col("__sl_sk").isNotNull() & (newer | (F.col("__sl_first") < F.col("__sl_created")))
        ).select(
            F.col("__sl_sk").alias(surrogate_col),
            key_col,
            *[F.when(newer, F.col(c)).otherwise(F.col(f"__sl_old_{c}")).alias(c) for c in attribute_cols],
            F.least("__sl_created", "__sl_first").alias(created_col),
            F.greatest("__sl_updated", load_col).alias(updated_col),
        )

    numbered = assign_consecutive_keys(
        fresh,
        [F.asc("__sl_first"), F.asc(key_col)],
        surrogate_col,
        start_after=int(max_key),
        num_partitions=num_partitions,
    ).select(
        surrogate_col,
        key_col,
        *attribute_cols,
        F.col("__sl_first").alias(created_col),
        F.col(load_col).alias(updated_col),
    )
    if target is None:
        return numbered.select(*out_cols)
    source = updates.unionByName(numbered)
    return merge_upsert(target.select(*out_cols), source.select(*out_cols), [key_col], check_unique=False)


def scd2_history(
    changes: DataFrame,
    key_cols: Sequence[str],
    sequence_col: str,
    tracked_cols: Sequence[str],
    valid_from_col: str = "valid_from",
    valid_to_col: str = "valid_to",
    validate: bool = True,
) -> DataFrame:
    """Type-2 history of each key from its change log.

    Exact repeats count once. Changes of a key are ordered by ``sequence_col``; a
    change opens a version unless its tracked values equal (exactly, NULL-safe) those
    of the change just before it. Each version carries the tracked values of its
    opening change, ``valid_from`` = that change's sequence value and ``valid_to`` =
    the next version's ``valid_from`` (NULL for the current version). Two different
    changes of one key with the same sequence value raise ``ValueError``.

    The windows are per key over that key's changes only.
    """
    key_cols, tracked_cols = list(key_cols), list(tracked_cols)
    distinct = changes.select(*key_cols, sequence_col, *tracked_cols).distinct()
    if validate:
        assert_one_row_per_key(distinct, [*key_cols, sequence_col], "change log")
    values = F.struct(*tracked_cols)
    w = Window.partitionBy(*key_cols).orderBy(sequence_col)
    opens = distinct.withColumn("__sl_prev", F.lag(values).over(w)).withColumn(
        "__sl_has_prev", F.lag(F.lit(True)).over(w)
    )
    opens = opens.where(F.col("__sl_has_prev").isNull() | ~values.eqNullSafe(F.col("__sl_prev")))
    versions = opens.withColumn(valid_to_col, F.lead(sequence_col).over(w))
    return versions.select(
        *key_cols,
        *tracked_cols,
        F.col(sequence_col).alias(valid_from_col),
        valid_to_col,
    )


def current_versions(history: DataFrame, valid_to_col: str = "valid_to") -> DataFrame:
    """The open version of each key."""
    return history.where(F.col(valid_to_col).isNull())


def versions_as_of(
    history: DataFrame,
    as_of,
    valid_from_col: str = "valid_from",
    valid_to_col: str = "valid_to",
) -> DataFrame:
    """The version of each key valid at instant ``as_of``."""
    ts = F.lit(as_of).cast("timestamp")
    return history.where(
        (F.col(valid_from_col) <= ts) & (F.col(valid_to_col).isNull() | (F.col(valid_to_col) > ts))
    )
