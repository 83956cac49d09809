"""Materialising intermediate results so that later steps read exactly one version.

Some plans read the same partitioned data twice (a per-partition summary, then the
rows). Spark re-derives range-partition bounds from a sample whose seed differs
between exchanges, so two reads of "the same" repartitioning may cut the data
differently. A reliable checkpoint writes the data once to the cluster's shared
checkpoint folder and cuts the lineage: both reads, and any task retried after an
executor is lost, then see identical partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starlayer.config import shared_dir

_FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_checkpoint_dir(df: DataFrame) -> None:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(df.sparkSession)}/rdd-checkpoints")


def stable(df: DataFrame) -> DataFrame:
    """Write ``df`` once to reliable checkpoint storage and return the stored copy.

    The copy needs none of the shuffle files behind it, so Spark removes them at once. Else
    those of a job with many steps would add up until the driver happens to collect garbage.
    """
    ensure_checkpoint_dir(df)
    conf = df.sparkSession.conf
    before = conf.get(_FILE_CLEANUP)
    conf.set(_FILE_CLEANUP, "true")
    try:
        # The setting holds for plans made while it is on.
        return df.select("*").checkpoint(eager=True)
    finally:
        conf.set(_FILE_CLEANUP, before)
