"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source gets a target number of words by its weight, up to ``most_repeats`` times
its own size; what a full source can't take is shared out again among the others.
Documents are dealt to shards of a source in a seeded order and laid end to end, and
that line is cut into blocks of equal size. The blocks to take are apportioned to the
shards by highest quotients (votes divided by 1, 3, 5, ...), which gives whole numbers
that add up. A shard then takes its quota from a seeded starting block onwards, going
round as often as needed, so a document is repeated at most ``most_repeats`` times.

Sources can be many and of any size: all sums are made by Spark, and a shard, which a
single task orders, holds a bounded number of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.operators.keys import assign_consecutive_keys
from starlayer.operators.materialize import stable

#: White space is a blank and the characters from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DIVISORS_AT_ONCE = 64


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most_repeats: int = 2
) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code point order, NULL last, get ``weights`` in turn.
    """
    numbered = assign_consecutive_keys(sizes, [F.col("source").isNull(), F.col("source")], "place", start_after=-1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod("place", F.lit(len(weights))) + 1).cast("int"))
    weighted = stable(numbered.withColumn("weight", weight.cast("double")))
    most = F.col("source_size") * F.lit(float(most_repeats))
    wanted = share * float(weighted.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0  # words for each unit of weight
    while True:
        full = most <= F.col("weight") * F.lit(level)
        taken, open_weight = weighted.agg(
            F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not open_weight:
            break
        higher = (wanted - (taken or 0.0)) / open_weight
        if higher <= level:
            break
        level = higher
    return weighted.withColumn("target", F.least(most, F.col("weight") * F.lit(level))).drop("place", "weight")


def highest_quotients(parties: DataFrame, votes: str, seats: int, order: list[str]) -> DataFrame:
    """Add ``quota``: ``seats`` shared among the rows by their ``votes``.

    A row's quota is its votes over a common divisor, rounded; the divisor is searched
    for, many candidates in one aggregation, until the quotas add up. Quotients that tie
    for the last seats go by ``order``.
    """
    quota = lambda divisor: F.floor(F.col(votes) / divisor + 0.5).cast("long")
    total, largest, rows = parties.agg(F.sum(votes), F.max(votes), F.count("*")).first()
    if not total or seats <= 0:
        return parties.withColumn("quota", F.lit(0).cast("long"))
    low, high = total / (2.0 * seats + 2.0 * rows), 4.0 * largest
    while high - low > 1e-12 * high:
        step = (high - low) / _DIVISORS_AT_ONCE
        tried = F.explode(F.array(*[F.lit(low + step * i) for i in range(1, _DIVISORS_AT_ONCE)]))
        sums = parties.select(votes, tried.alias("divisor")).groupBy("divisor").agg(F.sum(quota(F.col("divisor")))).collect()
        exact = [d for d, given in sums if given == seats]
        if exact:
            return parties.withColumn("quota", quota(F.lit(min(exact))))
        low = max([d for d, given in sums if given > seats], default=low)
        high = min([d for d, given in sums if given < seats], default=high)
    sure = parties.withColumn("quota", quota(F.lit(high)))
    left = seats - sure.agg(F.sum("quota")).first()[0]
    ties = sure.where(quota(F.lit(low)) > F.col("quota")).orderBy(*order).limit(left).select(*order, F.lit(1).alias("more"))
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in order]
    return (
        sure.alias("s")
        .join(ties.alias("t"), same, "left")
        .select("s.*", F.coalesce("t.more", F.lit(0)).alias("more"))
        .withColumn("quota", F.col("quota") + F.col("more"))
        .drop("more")
    )


def mix_sources(
    documents: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: int = 2,
    block_words: int = 64,
    shard_words: int = 5_000_000,
    seed: int = 17,
) -> DataFrame:
    """Per document: ``doc_id``, ``source``, ``size`` in words, its source's
    ``source_size`` and ``target``, and ``taken``, the words the mix takes of it with
    repeats counted.

    NULL texts have no words and are never taken; documents with a NULL source form a
    source of their own; repeated rows count each. The same rows always give the same
    mix, however they are partitioned.
    """
    sized = stable(documents.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    sources = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_repeats
    )
    sources = stable(sources.withColumn("shards", F.ceil((F.col("source_size") + 1) / F.lit(shard_words))))
    placed = (
        sized.alias("d")
        .join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
        .select("d.doc_id", "d.source", "size", "source_size", "target", "shards")
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("shard", F.pmod("draw", F.col("shards")))
    )
    shards = placed.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_size").alias("source_size"), F.first("target").alias("target")
    )
    votes = F.col("target") * F.col("shard_size") / F.greatest("source_size", F.lit(1))
    shards = stable(shards.select("source", "shard", "shard_size", votes.alias("votes")))
    wanted = shards.agg(F.sum("votes")).first()[0] or 0.0
    quotas = highest_quotients(shards, "votes", round(wanted / block_words), ["source", "shard"])
    return _take_blocks(placed, quotas, most_repeats, block_words, seed)


def _take_blocks(placed: DataFrame, quotas: DataFrame, most_repeats: int, block_words: int, seed: int) -> DataFrame:
    """Words taken of each document, from its place in its shard's line of documents."""
    line = Window.partitionBy("source", "shard").orderBy("draw", "doc_id", "size")
    rows = placed.withColumn("end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    goal = F.least(F.col("quota") * F.lit(block_words), F.col("shard_size") * F.lit(most_repeats))
    first_block = F.pmod(F.xxhash64("source", "shard", F.lit(seed)), F.ceil((F.col("shard_size") + 1) / F.lit(block_words)))
    quotas = quotas.select(
        "source",
        "shard",
        F.floor(goal / F.greatest("shard_size", F.lit(1))).alias("rounds"),
        (goal % F.greatest("shard_size", F.lit(1))).alias("rest"),
        (first_block * F.lit(block_words)).alias("from"),
        "shard_size",
    )
    overlap = lambda start, stop: F.greatest(
        F.lit(0), F.least("end", stop) - F.greatest(F.col("end") - F.col("size"), start)
    )
    stop = F.col("from") + F.col("rest")
    part = overlap(F.col("from"), stop) + overlap(F.lit(0), stop - F.col("shard_size"))
    same = F.col("r.source").eqNullSafe(F.col("q.source")) & (F.col("r.shard") == F.col("q.shard"))
    return (
        rows.alias("r")
        .join(quotas.alias("q"), same)
        .select(
            "doc_id",
            "r.source",
            "size",
            "source_size",
            "target",
            (F.col("rounds") * F.col("size") + part).cast("long").alias("taken"),
        )
    )
