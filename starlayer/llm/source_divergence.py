"""How far the sources of a language differ in the words they use.

Each source gives every kept term of its language a share, smoothed so that none is zero, in
units of 1e-9. Two sources differ in a term by ``(p - q)**2 / (p + q)``, rounded down.

Terms are numbered from the most to the least common one of their language and cut into
blocks. In a block, a source is a binary tree over the terms' counts. Subtrees that hold the
same counts are one node, wherever they stand and whichever source they belong to; as most
terms are rare, most subtrees are. Two sources are compared by walking both trees at once from
the top: each different pair of nodes is followed and priced once, however often it occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.config import new_work_dir
from starlayer.llm.batches import arrow_schema, as_batch, columns_of

UNIT = 1_000_000_000
#: Terms of one tree, as a power of two.
DEPTH = 12
#: Sources of a language that are compared with each other in one task.
SOURCES_AT_ONCE = 64
#: Different terms a task counts before it hands the counts on.
TERMS_AT_ONCE = 500_000

_KEEP = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
_PRICED = pa.schema({"lang": pa.string(), "a": pa.string(), "b": pa.string(), "value": pa.int64()})
_COUNTS = "lang string, source string, term string, n long, n_documents long"


def source_divergence(documents: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source.

    Part ``pair`` holds every other source of the language, with the sum over all kept terms;
    part ``term`` the ``top`` terms that the source uses more than the language as a whole.
    Ranks follow falling values, then the item's bytes.

    Terms are runs of letters, where any character beyond ASCII is a letter and A-Z are lowered. A
    language keeps those in at least ``least_documents`` of its documents. NULL in ``text``,
    ``lang`` or ``source`` is ''. Repeated rows count each time. A source without any term takes
    part, too; a language without kept terms gives 0 for all its pairs.
    """
    counts = _stored(_term_counts(documents), "term-counts")
    terms = _stored(_numbered_terms(counts.where("term <> ''"), least_documents), "terms")
    languages = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("total").alias("n_language"))
    used = _stored(counts.join(terms, ["lang", "term"]).drop("n_documents"), "used-terms")
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("n_source"))
    groups = counts.where("term = ''").select("lang", "source").join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = _stored(groups.fillna(0), "sources")
    order = [F.desc("value"), F.asc("item")]
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)).alias("rank")
    pairs = _pairs(groups, used, terms).select("*", rank)
    return pairs.unionByName(_typical_terms(groups, used).select("*", rank).where(F.col("rank") <= top))


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences and documents of each term by language and source; the term '' stands for
    the source itself."""
    fields = arrow_schema(_COUNTS)

    def count(batches):
        found: dict[tuple, dict[bytes, list[int]]] = {}
        held = 0
        for columns in columns_of(batches):
            for lang, source, text in zip(*columns, strict=True):
                known = found.setdefault((lang, source), {b"": [0, 0]})
                before = len(known)
                words = text.translate(_KEEP).split()
                for word in words:
                    if word in known:
                        known[word][0] += 1
                    else:
                        known[word] = [1, 0]
                for word in set(words):
                    known[word][1] += 1
                held += len(known) - before
                if held > TERMS_AT_ONCE:
                    yield from _count_batches(found, fields)
                    found, held = {}, 0
        yield from _count_batches(found, fields)

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = documents.select(text("lang"), text("source"), text("text").cast("binary"))
    partial = rows.mapInArrow(count, _COUNTS)
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_documents").alias("n_documents"))


def _count_batches(found: dict, fields: pa.Schema):
    for (lang, source), terms in found.items():
        listed = list(terms.items())
        for start in range(0, len(listed), 50_000):
            part = listed[start : start + 50_000]
            yield as_batch([(lang, source, term.decode(), *numbers) for term, numbers in part], fields)


def _numbered_terms(counts: DataFrame, least_documents: int) -> DataFrame:
    """The kept terms of each language with their block and place, common ones first."""
    total = counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("n_documents").alias("held"))
    order = ["lang", F.desc("total"), "term"]
    kept = total.where(F.col("held") >= least_documents).repartitionByRange(*order).sortWithinPartitions(*order)
    number = F.monotonically_increasing_id()
    return kept.select(
        "lang", "term", "total", F.shiftright(number, DEPTH).alias("block"), number.bitwiseAND((1 << DEPTH) - 1).cast("int").alias("place")
    )


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in units of 1e-9; exact, as the product may exceed a long."""
    product = (n + 2).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", product, (total + 2 * terms).cast("decimal(20,0)")) + 1


def _typical_terms(groups: DataFrame, used: DataFrame) -> DataFrame:
    shares = used.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        F.col("term").alias("item"),
        _share(F.col("n"), F.col("n_source"), F.col("n_terms")).alias("p"),
        _share(F.col("total"), F.col("n_language"), F.col("n_terms")).alias("q"),
    )
    return shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))


def _pairs(groups: DataFrame, used: DataFrame, terms: DataFrame) -> DataFrame:
    """The summed difference of any two sources of a language, in both directions.

    Each task compares up to twice ``SOURCES_AT_ONCE`` sources in one block of terms.
    """
    # A language without terms still has pairs, so it gets an empty block.
    blocks = terms.groupBy("lang", "block").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    parts = groups.groupBy("lang").agg(F.ceil(F.count("*") / SOURCES_AT_ONCE).alias("parts"))
    own = F.pmod(F.xxhash64("source"), "parts")
    heads = groups.join(parts, "lang").join(blocks, "lang", "left").fillna(-1, ["block"]).withColumn("own", own)
    leaves = used.select("lang", "source", "block", "place", "n").join(parts, "lang").withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    key = ["lang", "block", F.least("own", "other").alias("part_a"), F.greatest("own", "other").alias("part_b")]
    heads = heads.select("*", other).select(*key, "own", "source", "n_source", "n_terms", "first", "last")
    leaves = leaves.select("*", other).select(*key, "source", "place", "n")
    names = ["lang", "block", "part_a", "part_b"]
    priced = heads.groupBy(*names).cogroup(leaves.groupBy(*names)).applyInArrow(_compare_sources, "lang string, a string, b string, value long")
    summed = priced.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    return summed.select("lang", "value", both.alias("pair")).select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")


class CountTrees:
    """Trees over one block's counts, a row of ``counts`` each, in which equal subtrees are one node.

    ``levels[0]`` lists the different counts, and each further level the different pairs of
    nodes of the level below; ``roots`` holds the node of each row at the top.
    """

    def __init__(self, counts: np.ndarray):
        values, nodes = np.unique(counts, return_inverse=True)
        self.levels, nodes = [values], nodes.reshape(counts.shape)
        while nodes.shape[1] > 1:
            pairs, nodes = np.unique(nodes[:, ::2].astype(np.int64) << 32 | nodes[:, 1::2], return_inverse=True)
            nodes = nodes.reshape(len(counts), -1)
            self.levels.append(pairs)
        self.roots = nodes[:, 0]

    def difference(self, a: int, b: int, shares_a: np.ndarray, shares_b: np.ndarray) -> int:
        """The summed difference of rows ``a`` and ``b``, given each one's share for every count."""
        x, y, down = self.roots[a : a + 1], self.roots[b : b + 1], []
        for pairs in self.levels[:0:-1]:
            x, y = pairs[x], pairs[y]
            left, right = (x >> 32) << 32 | y >> 32, (x & 0xFFFFFFFF) << 32 | y & 0xFFFFFFFF
            met, places = np.unique(np.concatenate([left, right]), return_inverse=True)
            down.append(places)
            x, y = met >> 32, met & 0xFFFFFFFF
        p, q = shares_a[x], shares_b[y]
        prices = (p - q) ** 2 // (p + q)
        for places in reversed(down):
            both = prices[places]
            prices = both[: len(both) // 2] + both[len(both) // 2 :]
        return int(prices[0])


def _compare_sources(heads: pa.Table, leaves: pa.Table) -> pa.Table:
    rows = heads.to_pylist()
    rows.sort(key=lambda row: row["source"].encode())
    number = {row["source"]: i for i, row in enumerate(rows)}
    first, last = (rows[0]["first"], rows[0]["last"]) if rows[0]["block"] >= 0 else (0, -1)
    width = last - first + 1
    # The tree's size is a power of two; what fills it up has the same share everywhere.
    counts = np.full((len(rows), 1 << max(width - 1, 0).bit_length()), -1, np.int64)
    counts[:, :width] = 0
    at = np.fromiter(map(number.__getitem__, leaves.column("source").to_pylist()), np.int64, leaves.num_rows)
    counts[at, leaves.column("place").to_numpy() - first] = leaves.column("n").to_numpy()
    trees = CountTrees(counts)
    shares = [
        np.array([1 + UNIT * (n + 2) // (row["n_source"] + 2 * row["n_terms"]) if n >= 0 else 1 for n in trees.levels[0].tolist()], np.int64)
        for row in rows
    ]
    apart = rows[0]["part_a"] != rows[0]["part_b"]
    found = [
        (rows[a]["lang"], rows[a]["source"], rows[b]["source"], trees.difference(a, b, shares[a], shares[b]))
        for a in range(len(rows))
        for b in range(a + 1, len(rows))
        if not (apart and rows[a]["own"] == rows[b]["own"])
    ]
    return pa.Table.from_batches([as_batch(found, _PRICED)])
