"""Row identifiers and surrogate keys without a single-partition step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.operators.ranking import with_group_prefix


def with_unique_row_id(df: DataFrame, out_col: str = "row_id") -> DataFrame:
    """Tag each row with a unique, non-NULL 64-bit id.

    Values depend on partitioning and have gaps; each task numbers its own rows, so
    nothing is gathered anywhere.
    """
    return df.withColumn(out_col, F.monotonically_increasing_id())


def assign_consecutive_keys(
    df: DataFrame,
    order_keys: Sequence[Column],
    out_col: str,
    start_after: int | Column = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start_after + 1, start_after + 2, ...`` without gaps in the
    order given by ``order_keys``, which must make rows unique.

    Rows are range-partitioned by the order, numbered inside each partition, and
    offset by the row counts of the partitions before them, so a global numbering is
    obtained without sending all rows through one task.
    """
    offset = start_after if isinstance(start_after, Column) else F.lit(int(start_after))
    numbered = with_group_prefix(df, [], order_keys, out_col, num_partitions=num_partitions)
    return numbered.withColumn(out_col, (F.col(out_col) + offset + F.lit(1)).cast("bigint"))
