"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves the vectors again and again, by their projection on the difference of two
random vectors. The forest is grown on a bounded sample, and every vector is then put into
one leaf of each tree. A query searches all trees through one shared priority queue, which
always opens the branch that the query is deepest inside of, or least outside of, until it
has visited enough leaves and these hold as many vectors as are wanted. What lies in them is ranked by its exact inner product.

How many leaves are enough is measured: on the sample, against brute force, until the
wanted recall is reached. Vectors of different length are compared by inner product too,
so they get one more coordinate that gives all of them the same length.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.llm.batches import arrow_schema, as_batch, map_rows

_FOUND = "query_id long, found array<struct<away:double,vec_id:long>>"


@dataclass
class Forest:
    """Trees of equal depth; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    normals: np.ndarray
    cuts: np.ndarray
    depth: int
    longest: float
    visits: int = 0

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, leaf: int, longest: float, seed: int = 23) -> Forest:
        draw = np.random.default_rng(seed)
        depth = max(1, math.ceil(math.log2(max(2, len(sample) / leaf))))
        nodes = (1 << depth) - 1
        forest = cls(np.zeros((trees, nodes, sample.shape[1] + 1)), np.zeros((trees, nodes)), depth, longest)
        lifted = forest.lift(sample)
        for tree in range(trees):
            rows = {0: np.arange(len(sample))}
            for node in range(nodes):
                members = rows.pop(node)
                inside = lifted[members]
                ends = inside[draw.integers(0, len(inside), 2)] if len(inside) else np.zeros((2, lifted.shape[1]))
                normal = ends[0] - ends[1]
                if not normal.any():
                    normal = draw.normal(size=lifted.shape[1])
                normal /= np.linalg.norm(normal)
                forest.normals[tree, node] = normal
                forest.cuts[tree, node] = np.median(inside @ normal) if len(inside) else 0.0
                right = inside @ normal > forest.cuts[tree, node]
                rows[2 * node + 1], rows[2 * node + 2] = members[~right], members[right]
        return forest

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0.0, self.longest**2 - (vectors**2).sum(axis=1)))
        return np.column_stack([vectors, rest])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through the forest."""
        lifted = self.lift(vectors)
        out = np.empty((len(vectors), len(self.cuts)), np.int64)
        for tree, (normals, cuts) in enumerate(zip(self.normals, self.cuts, strict=True)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                right = np.einsum("ij,ij->i", lifted, normals[node]) > cuts[node]
                node = 2 * node + 1 + right
            out[:, tree] = node - len(cuts) + (tree << self.depth)
        return out

    def search(self, queries: np.ndarray, visits: int, sizes: dict[int, int] | None = None, least: int = 0) -> list[list[int]]:
        """The first leaves that each query's queue yields: ``visits`` of them, and more until
        those of one tree hold ``least`` vectors by ``sizes``, as trees share their vectors.
        """
        nodes = self.cuts.shape[1]
        flat = self.normals.reshape(-1, self.normals.shape[2])[:, :-1]
        margins = (queries @ flat.T - self.cuts.ravel()).reshape(len(queries), len(self.cuts), nodes)
        return [self._opened(m.tolist(), visits, nodes, sizes or {}, least) for m in margins]

    def _opened(self, margins: list[list[float]], visits: int, nodes: int, sizes: dict[int, int], least: int) -> list[int]:
        queue = [(-math.inf, tree, 0) for tree in range(len(margins))]
        leaves: list[int] = []
        held = [0] * len(margins)
        while queue and (len(leaves) < visits or max(held) < least):
            outside, tree, node = heapq.heappop(queue)
            if node >= nodes:
                leaves.append(node - nodes + (tree << self.depth))
                held[tree] += sizes.get(leaves[-1], 0)
                continue
            margin = margins[tree][node]
            heapq.heappush(queue, (max(outside, margin), tree, 2 * node + 1))
            heapq.heappush(queue, (max(outside, -margin), tree, 2 * node + 2))
        return leaves

    def measure(self, sample: np.ndarray, k: int, recall: float, tried: int = 200) -> None:
        """Set ``visits`` to what finds ``recall`` of the sample's true neighbours."""
        queries = sample[:tried]
        scores = queries @ sample.T
        scores[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
        k = min(k, len(sample) - 1)
        nearest = np.argsort(-scores, axis=1)[:, :k]
        leaves, most = self.leaves(sample), len(self.cuts) << self.depth
        needed = []
        for opened, near in zip(self.search(queries, most), nearest, strict=True):
            turn = np.empty(most, np.int64)
            turn[opened] = np.arange(1, most + 1)
            needed += turn[leaves[near]].min(axis=1).tolist()
        self.visits = int(np.quantile(needed, recall, method="higher")) if needed else most


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without vectors that are NULL, zero, of
    unusual dimension or hold a NULL or non-finite component. A repeated ``vec_id`` keeps
    its smallest vector.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    rows = rows.where(F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("embedding") == (common["n"] if common else 0))
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    trees: int = 4,
    sample: int = 16_384,
    leaf: int = 128,
    recall: float = 0.95,
    block: int = 8_192,
) -> DataFrame:
    """For the rows of ``vectors`` (``vec_id``, ``embedding``) where ``is_query`` holds, the
    ``k`` others with the largest inner product: ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``. Ties go to the smaller ``vec_id``; repeated rows count once.

    At most ``sample`` vectors shape the trees; every vector is searched. Leaves of any size
    are compared in blocks of about ``block`` vectors by ``block`` queries.
    """
    rows = valid_vectors(vectors)
    total, longest = rows.agg(F.count("*"), F.sqrt(F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)))).first()
    empty = rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if total < 2:
        return empty
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < F.lit(int(min(1.0, sample / total) * (1 << 30)))
    seen = np.array([r[0] for r in rows.where(draw).limit(sample).select("embedding").collect()] or [rows.first()["embedding"]])
    forest = Forest.grow(seen, trees, leaf, longest)
    forest.measure(seen, k, recall)
    shared = rows.sparkSession.sparkContext.broadcast(forest)

    def put(ids, embeddings):
        for vec_id, embedding, leaves in zip(ids, embeddings, shared.value.leaves(np.array(embeddings)), strict=True):
            yield vec_id, embedding, leaves.tolist()

    def ask(ids, embeddings):
        # The query itself is one of the vectors in the leaves.
        opened = shared.value.search(np.array(embeddings), shared.value.visits, sizes, k + 1)
        for vec_id, embedding, leaves in zip(ids, embeddings, opened, strict=True):
            yield vec_id, embedding, leaves

    schema = "vec_id long, embedding array<double>, leaves array<long>"
    placed = map_rows(rows, put, schema).select("vec_id", "embedding", F.explode("leaves").alias("leaf"))
    sizes = dict(placed.groupBy("leaf").count().collect())
    asked = map_rows(rows.where(is_query), ask, schema).select("vec_id", "embedding", F.explode("leaves").alias("leaf"))
    placed, asked = _in_blocks(placed, asked, sizes, trees << forest.depth, block)
    keys = ["leaf", "part", "query_part"]
    found = asked.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInArrow(_ranker(k), _FOUND)
    # Every tree can find a vector once, so the best k are among the first k for each tree.
    first = F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k * trees)
    best = found.groupBy("query_id").agg(F.slice(F.array_distinct(first), 1, k).alias("found"))
    return best.select("query_id", F.posexplode("found")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.away")).alias("score")
    )


def _in_blocks(placed: DataFrame, asked: DataFrame, sizes: dict[int, int], leaves: int, block: int) -> tuple[DataFrame, DataFrame]:
    """Deal large leaves into parts, so that each part meets each part of the queries."""

    def parts(sizes: dict[int, int]) -> Column:
        counts = F.array(*[F.lit(-(-sizes.get(i, 1) // block)).cast("long") for i in range(leaves)])
        return F.element_at(counts, (F.col("leaf") + 1).cast("int"))

    own, other = parts(sizes), parts(dict(asked.groupBy("leaf").count().collect()))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    return (
        placed.withColumn("part", part(own)).withColumn("query_part", every(other)),
        asked.withColumn("query_part", part(other)).withColumn("part", every(own)),
    )


def _ranker(k: int):
    """Exact ranking of one part of a leaf for the queries that visit it."""
    fields = arrow_schema(_FOUND)

    def matrix(table: pa.Table) -> np.ndarray:
        column = table.column("embedding").combine_chunks()
        return column.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)

    def rank(asked: pa.Table, placed: pa.Table) -> pa.Table:
        rows = []
        if asked.num_rows and placed.num_rows:
            ids, vectors = placed.column("vec_id").to_numpy(), matrix(placed)
            for query_id, query, scores in zip(asked.column("vec_id").to_pylist(), matrix(asked), matrix(asked) @ vectors.T, strict=True):
                scores[ids == query_id] = -np.inf
                # Rounding differs within a matrix product, so near ties are kept and summed anew.
                least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                slack = 1e-9 * (1 + abs(least)) if least > -np.inf else 0.0
                near = np.flatnonzero((scores >= least - slack) & (scores > -np.inf))
                exact = (vectors[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:k]
                rows.append((query_id, [{"away": -s, "vec_id": i} for s, i in zip(exact[best].tolist(), ids[near][best].tolist(), strict=True)]))
        return pa.Table.from_batches([as_batch(rows, fields)])

    return rank
