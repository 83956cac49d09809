"""Ranking within groups that holds up when one group is a large share of the data.

``Window.partitionBy(year).orderBy(amount)`` sends every row of a year to one task.
With a handful of years, a few tasks sort the whole table. The operators here cut the
rows into ranges instead: rows are spread over many partitions by the
full sort key, each partition numbers its own rows, and a small summary of the
partitions turns local numbers into global ones. No group is ever gathered in one
task, and neither are the rows that share one frequent value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starlayer.operators.materialize import stable

_RID = "__sl_rk_rid"
_PID = "__sl_rk_pid"
_FIRST = "__sl_rk_first"
_COUNT = "__sl_rk_count"
_BEFORE = "__sl_rk_before"
_START = "__sl_rk_start"
_VALUES = "__sl_rk_values"
_DENSE = "__sl_rk_dense"
_RANK = "__sl_rk_rank"

# JSON options that keep microseconds.
_EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

#: Sort keys that are sampled for each range of rows.
SAMPLES_A_RANGE = 20

# monotonically_increasing_id keeps the partition index in the upper 31 bits and the
# record number within the partition in the lower 33 bits.
_PARTITION_SHIFT = 33


def _sort_key(name: str, descending: bool) -> Column:
    return F.desc_nulls_last(name) if descending else F.asc_nulls_last(name)


def _range_numbered(
    df: DataFrame, group_cols: Sequence[str], order_keys: Sequence[Column], num_partitions: int | None
) -> DataFrame:
    """Cut ``df`` into ranges of (groups, order keys) and number the sorted rows of each.

    Range bounds come from a sample, so the numbered rows are stored once: the summary
    and the final numbering must see the same cut.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    full_order = [F.asc_nulls_first(c) for c in group_cols] + list(order_keys)
    return stable(
        df.repartitionByRange(n, *full_order)
        .sortWithinPartitions(*full_order)
        .withColumn(_RID, F.monotonically_increasing_id())
        .withColumn(_PID, F.shiftright(F.col(_RID), _PARTITION_SHIFT))
    )


def _earlier(group_cols: Sequence[str]):
    """Window over the partitions that hold earlier rows of the same group."""
    return Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)


def _match(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Inner join on equal partition and equal ``cols``, where NULL equals NULL."""
    renamed = right.withColumnsRenamed({c: f"__sl_rk_r{c}" for c in [_PID, *cols]})
    cond = F.col(_PID) == F.col(f"__sl_rk_r{_PID}")
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__sl_rk_r{c}"))
    return left.join(renamed, cond).drop(*[f"__sl_rk_r{c}" for c in [_PID, *cols]])


def with_group_prefix(
    df: DataFrame,
    group_cols: Sequence[str],
    order_keys: Sequence[Column],
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the number of rows that come before each row within its group,
    in the order ``order_keys``.

    Rows with equal sort keys are numbered in an arbitrary but consistent order, so the
    keys should make rows unique unless such rows are interchangeable. Group columns
    may be NULL; NULL is a group of its own.
    """
    group_cols = list(group_cols)
    rows = _range_numbered(df, group_cols, order_keys, num_partitions)
    # One row per partition and group: at most partitions + groups rows.
    slices = rows.groupBy(_PID, *group_cols).agg(F.min(_RID).alias(_FIRST), F.count("*").alias(_COUNT))
    slices = slices.withColumn(_BEFORE, F.coalesce(F.sum(_COUNT).over(_earlier(group_cols)), F.lit(0)))
    numbered = _match(rows, slices.drop(_COUNT), group_cols)
    return numbered.withColumn(out_col, F.col(_BEFORE) + F.col(_RID) - F.col(_FIRST)).drop(_RID, _PID, _FIRST, _BEFORE)


def _after(row: Sequence[Column], bound: Column, descending: Sequence[bool]) -> Column:
    """Whether a row's sort key comes after ``bound`` or equals it, NULLs last."""
    result = F.lit(True)
    for n, (value, down) in reversed(list(enumerate(zip(row, descending, strict=True)))):
        limit = bound.getField(f"k{n}")
        beyond = value < limit if down else value > limit
        beyond = F.when(limit.isNull(), False).when(value.isNull(), True).otherwise(beyond)
        result = beyond | (value.eqNullSafe(limit) & result)
    return result


def _range_number(df: DataFrame, cols: Sequence[str], descending: Sequence[bool], ranges: int) -> Column:
    """The number of the range that a row belongs to, in the order of ``cols``.

    The bounds come from a random sample of ``SAMPLES_A_RANGE`` keys for each range. They are
    constants of the returned expression, so every plan that uses it cuts the rows alike.
    """
    keys = [F.col(c).alias(f"k{n}") for n, c in enumerate(cols)]
    sample = df.select(*keys).orderBy(F.rand(17)).limit(ranges * SAMPLES_A_RANGE)
    ordered = sample.orderBy(*[_sort_key(f"k{n}", down) for n, down in enumerate(descending)])
    found = [row[0] for row in ordered.select(F.to_json(F.struct("*"), _EXACT_TIMES)).collect()]
    chosen = found[SAMPLES_A_RANGE::SAMPLES_A_RANGE]
    if not chosen:
        return F.lit(0)
    bounds = F.from_json(F.lit(f"[{','.join(chosen)}]"), ArrayType(sample.schema), _EXACT_TIMES)
    # Binary search: each step skips half of the bounds that are left.
    steps = F.array(*[F.lit(1 << n) for n in reversed(range(len(chosen).bit_length()))])
    row = [F.col(c) for c in cols]

    def search(at: Column, step: Column) -> Column:
        ahead = (at + step <= len(chosen)) & _after(row, F.get(bounds, at + step - 1), descending)
        return F.when(ahead, at + step).otherwise(at)

    # It is never NULL; this spares the filter that a join on it would add.
    return F.coalesce(F.aggregate(steps, F.lit(0), search), F.lit(0))


def _slices(rows: DataFrame, group_cols: list[str], order_by: list[str], keys: Sequence[Column]) -> DataFrame:
    """For each range and group of ``rows``, what turns local ranks into those of the group.

    ``__sl_rk_before`` and ``__sl_rk_values`` count the rows and the different values of earlier
    ranges, and ``__sl_rk_start`` the rows before the range's first value. A frequent value can
    fill the end of one range, several whole ones and the start of another. All of them take the
    start of the first and count it once.
    """
    counted = rows.groupBy(_PID, *group_cols, *order_by).agg(F.count("*").alias(_COUNT))
    nth = F.row_number().over(Window.partitionBy(_PID, *group_cols).orderBy(*keys))
    value = F.struct(*order_by)
    slices = counted.withColumn("nth", nth).groupBy(_PID, *group_cols).agg(
        F.sum(_COUNT).alias("rows"),
        F.count("*").alias("values"),
        F.min_by(value, "nth").alias("head"),
        F.max_by(value, "nth").alias("tail"),
        F.max_by(_COUNT, "nth").alias("tail_rows"),
    )
    earlier = _earlier(group_cols)
    previous_tail = F.lag(F.struct("tail")).over(Window.partitionBy(*group_cols).orderBy(_PID))
    slices = slices.withColumns(
        {
            _BEFORE: F.coalesce(F.sum("rows").over(earlier), F.lit(0)),
            "continued": F.struct("head").eqNullSafe(previous_tail).cast("int"),
        }
    )
    # Where the last value of a range starts, unless it started in an earlier one.
    tail_start = F.when((F.col("continued") == 0) | (F.col("values") > 1), F.col(_BEFORE) + F.col("rows") - F.col("tail_rows"))
    slices = slices.withColumn("tail_start", tail_start)
    start = F.when(F.col("continued") == 1, F.last("tail_start", ignorenulls=True).over(earlier)).otherwise(F.col(_BEFORE))
    values = F.coalesce(F.sum(F.col("values") - F.col("continued")).over(earlier), F.lit(0)) - F.col("continued")
    return slices.select(_PID, *group_cols, _BEFORE, start.alias(_START), values.alias(_VALUES))


def add_rankings(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    descending: bool = True,
    tie_breakers: Sequence[str] = (),
    dense_rank_col: str | None = "flag",
    rank_col: str | None = "rank_flag",
    row_number_col: str | None = "row_flag",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add dense rank, rank and row number within ``partition_by`` groups.

    Rows are ordered by ``order_by`` (descending by default, NULLs last). Dense rank
    and rank depend only on those values; the row number also orders by the
    ``tie_breakers`` (ascending), which should make positions unique. They also spread
    the rows of a frequent value over several partitions. Any of the three output
    columns may be left out by passing ``None``. All input columns pass through
    unchanged; the result has one row per input row.

    ``df`` is read three times, for a sample, a summary and the rows, so it must give the same
    rows each time. Each row is shuffled once, to the task that numbers its range.
    """
    group_cols, order_by, tie_breakers = list(partition_by), list(order_by), list(tie_breakers)
    ranges = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    directions = [False] * len(group_cols) + [descending] * len(order_by) + [False] * len(tie_breakers)
    rows = df.withColumn(_PID, _range_number(df, group_cols + order_by + tie_breakers, directions, ranges))
    keys = [_sort_key(c, descending) for c in order_by]
    slices = _slices(rows, group_cols, order_by, keys)
    by_value = Window.partitionBy(_PID, *group_cols).orderBy(*keys)
    by_row = Window.partitionBy(_PID, *group_cols).orderBy(*keys, *[F.asc_nulls_last(c) for c in tie_breakers])
    # The row numbers come first, as their order also serves the ranks.
    rows = rows.withColumn(_RID, F.row_number().over(by_row))
    rows = rows.withColumns({_DENSE: F.dense_rank().over(by_value), _RANK: F.rank().over(by_value)})
    ranked = _match(rows, slices, group_cols)
    ranks = {
        dense_rank_col: F.col(_VALUES) + F.col(_DENSE),
        rank_col: F.when(F.col(_DENSE) == 1, F.col(_START) + 1).otherwise(F.col(_BEFORE) + F.col(_RANK)),
        row_number_col: F.col(_BEFORE) + F.col(_RID),
    }
    added = {name: rank.cast("int") for name, rank in ranks.items() if name}
    return ranked.withColumns(added).drop(_RID, _PID, _DENSE, _RANK, _BEFORE, _START, _VALUES)


def top_with_ties(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    k: int,
    rank_col: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """Rows whose rank (one plus the number of rows of the group strictly before them)
    is at most ``k``; ties at the boundary are all kept.

    Spark applies the limit within each input partition before the shuffle, so only
    rows that can still win are moved.
    """
    w = Window.partitionBy(*partition_by).orderBy(*[_sort_key(c, descending) for c in order_by])
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)
