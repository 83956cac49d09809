"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.operators.materialize import stable

#: Few edges are kept in few partitions, as each round costs every partition some files.
EDGES_A_TASK = 500_000


def component_labels(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for every node of
    ``edges`` (``a``, ``b``) that isn't the smallest itself.

    Large-star and small-star steps alternate: each node's neighbours are linked to the
    smallest of them, first the larger, then the smaller ones. Minima are aggregated
    before they are joined back, so a node with very many edges is no bottleneck. The
    edges are checkpointed after each round; the rounds grow with the logarithm of the
    longest path.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = stable(pairs.distinct())
    now, before = _checksum(pairs), None
    tasks = now[0] // EDGES_A_TASK + 1
    while now[0] and now != before:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(tasks)
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.coalesce(tasks).distinct().coalesce(tasks)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = small.unionByName(least.withColumnRenamed("least", "b")).coalesce(tasks).distinct()
        pairs = stable(pairs.coalesce(tasks))
        before, now = now, _checksum(pairs)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("label"))


def _checksum(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
