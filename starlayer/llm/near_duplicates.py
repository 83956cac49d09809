"""Near-duplicate documents by order MinHash, verified by alignment.

A text is its runs of five words, each labelled with its occurrence number. One order
MinHash sketch takes the few runs that are smallest under a random ordering and hashes
them in the order in which they stand in the text; so texts share sketches if they are
close in edit distance, not just alike in vocabulary. Documents that share any of their
sketches are candidates.

Candidates are aligned: the longest chain of equal runs that keeps the order in both texts
is the alignment, whatever the occurrence numbers of its runs. Its share of all runs of the
two texts must reach ``similarity``.

Groups aren't expanded into all pairs. Equal texts are merged first. Then the documents
that share a sketch are aligned with a few hubs among them, those with the most company.
Of the candidates that are still apart, each is aligned with its closest ones, and in the
end with all that are left. Candidates are skipped only if they can't be similar: every
text has a small mark, and two marks differ in no more bits than the texts do in runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlayer.llm.batches import arrow_schema, as_batch, map_rows
from starlayer.llm.components import component_labels
from starlayer.llm.shingles import labelled, shingles
from starlayer.llm.words import WordHashes, folded_words
from starlayer.operators.materialize import stable

#: Documents of each bucket that are aligned with all others of the bucket.
HUBS = 4
#: Candidates that a document is aligned with at a time, while links are still found.
CLOSEST = 4
MARK_BITS = 2048
#: Larger buckets are compared in blocks of about so many documents.
BLOCK = 512
#: Entries of buckets that one task handles without a shuffle.
MEMBERS_A_TASK = 100_000


def order_sketches(shingles: np.ndarray, sketches: int, taken: int, seed: int = 11) -> list[int]:
    """One signed 64-bit hash for each sketch of ``taken`` shingles in text order."""
    out = []
    for salt in np.random.default_rng(seed).integers(1, 1 << 63, sketches, dtype=np.uint64):
        ranks = (shingles ^ salt) * np.uint64(0x9E3779B97F4A7C15)
        ranks ^= ranks >> np.uint64(29)
        ranks *= np.uint64(0xBF58476D1CE4E5B9)
        smallest = np.argpartition(ranks, taken - 1)[:taken] if len(ranks) > taken else np.arange(len(ranks))
        chosen = shingles[np.sort(smallest)]
        out.append(xxhash.xxh3_64_intdigest(chosen.tobytes(), seed=int(salt)) - (1 << 63))
    return out


def parity_mark(shingles: np.ndarray) -> bytes:
    """For each of ``MARK_BITS`` classes of shingles, whether their number is odd."""
    classes = (shingles % np.uint64(MARK_BITS)).astype(np.int64)
    return np.packbits(np.bincount(classes, minlength=MARK_BITS) & 1).tobytes()


def longest_common_order(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest chain of equal runs that keeps the order of both texts.

    Equal starts and ends belong to it. Between them, one integer holds a bit for each run
    of ``a``, and each run of ``b`` updates all bits at once.
    """
    start = _equal_start(a, b)
    a, b = a[start:], b[start:]
    end = _equal_start(a[::-1], b[::-1])
    a, b = a[: len(a) - end], b[: len(b) - end]
    a, b = a[np.isin(a, b)], b[np.isin(b, a)]
    places: dict[int, list[int]] = {}
    for place, run in enumerate(a.tolist()):
        places.setdefault(run, []).append(place)
    bits = lambda run: sum(1 << place for place in places[run])
    # The bits of rarer runs are cheap to make, and keeping them would take much memory.
    frequent = {run: bits(run) for run, found in places.items() if len(found) > 32}
    every = free = (1 << len(a)) - 1
    for run in b.tolist():
        hit = free & (frequent.get(run) or bits(run))
        free = (free + hit | free - hit) & every
    return start + end + len(a) - free.bit_count()


def _equal_start(a: np.ndarray, b: np.ndarray) -> int:
    most = min(len(a), len(b))
    other = np.flatnonzero(a[:most] != b[:most])
    return int(other[0]) if len(other) else most


def aligned_share(a: np.ndarray, b: np.ndarray, similarity: float) -> float:
    """Runs in the best in-order alignment of two texts, over all their runs.

    It is 0 for texts that have too few runs in common to reach ``similarity``.
    """
    _, at, to = np.intersect1d(labelled(a), labelled(b), assume_unique=True, return_indices=True)
    chain, both = len(to), len(a) + len(b)
    if not chain or chain / (both - chain) < similarity:
        return 0.0
    if (np.diff(to[np.argsort(at)]) < 0).any():
        chain = longest_common_order(a, b)
    return chain / (both - chain)


def near_duplicate_classes(
    documents: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    sketches: int = 16,
    taken: int = 3,
) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest ``doc_id`` among its near duplicates,
    for every document.

    Documents are in one class if a chain of near duplicates links them. Texts whose words
    are equal are copies, whatever their case and punctuation; texts without any word are
    copies if they are the same. A NULL text or NULL ``doc_id`` is in a class of its own.
    """
    hashes = WordHashes()

    def sketch(ids, texts):
        for doc_id, text in zip(ids, texts, strict=True):
            runs = labelled(shingles(text, words, hashes))
            digest = xxhash.xxh3_128_digest(b" ".join(folded_words(text)) or b"\0" + text)
            yield doc_id, digest, order_sketches(runs, sketches, taken) if len(runs) else []

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    known = texts.where("doc_id IS NOT NULL AND text IS NOT NULL")
    sketched = stable(map_rows(known, sketch, "doc_id long, digest binary, keys array<long>"))
    firsts = stable(sketched.groupBy("digest").agg(F.min("doc_id").alias("first")))
    copies = sketched.join(firsts, "digest").where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    distinct = sketched.join(firsts.select(F.col("first").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
    buckets = distinct.select("doc_id", F.explode("keys").alias("key")).distinct()
    shared = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    links = _verified_links(known, stable(buckets.join(shared, "key")), words, similarity)
    labels = component_labels(copies.unionByName(links))
    return (
        documents.select("doc_id")
        .join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", F.coalesce("label", "doc_id").alias("class_id"))
    )


def _verified_links(texts: DataFrame, buckets: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar documents that share a ``key`` of ``buckets``.

    First, the ``HUBS`` documents of each bucket with the most company in all their buckets
    are aligned with the rest of it. Then each document is aligned with the closest ones that
    aren't connected to it yet. When that finds no more links, all remaining pairs are aligned.
    """
    company = buckets.join(buckets.groupBy("key").agg(F.count("*").alias("n")), "key")
    company = stable(company.groupBy("doc_id").agg(F.sum("n").alias("company")))
    texts = stable(texts.join(company.select("doc_id"), "doc_id", "left_semi"))
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("company"), "doc_id"))
    hubs = buckets.join(company, "doc_id").withColumn("rank", rank).where(F.col("rank") <= HUBS)
    pairs = buckets.join(hubs.select("key", F.col("doc_id").alias("hub")), "key").where("doc_id <> hub")
    pairs = pairs.select(F.greatest("doc_id", "hub").alias("doc_id"), F.least("doc_id", "hub").alias("hub")).distinct()
    links = stable(_similar(pairs, texts, words, similarity))
    marks, labels, closest = stable(_marks(texts, words)), component_labels(links), CLOSEST
    buckets = _open_buckets(buckets, labels)
    while not buckets.isEmpty():
        found = stable(_similar(_apart(buckets, marks, similarity, closest), texts, words, similarity))
        # Labels link the same documents as all links behind them, of which there are many more.
        links = labels.toDF("a", "b").unionByName(found)
        if closest is None:
            return links
        if found.isEmpty():
            closest = None
        else:
            labels = component_labels(links)
            buckets = _open_buckets(buckets.select("key", "doc_id"), labels)
    return labels.toDF("a", "b")


def _open_buckets(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """``key``, ``doc_id`` and ``label`` of the buckets whose documents aren't all connected.

    Labels only ever merge, so the other buckets are settled for good. What is left is
    mostly small and kept in as few partitions.
    """
    members = buckets.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    members = members.select("key", "doc_id", F.coalesce("label", "doc_id").alias("label"))
    apart = members.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
    members = stable(members.join(apart.select("key"), "key", "left_semi"))
    return members.coalesce(members.count() // MEMBERS_A_TASK + 1)


def _marks(texts: DataFrame, words: int) -> DataFrame:
    hashes = WordHashes()

    def mark(ids, texts):
        for doc_id, text in zip(ids, texts, strict=True):
            runs = labelled(shingles(text, words, hashes))
            yield doc_id, len(runs), parity_mark(runs)

    return map_rows(texts.select("doc_id", "text"), mark, "doc_id long, runs long, mark binary")


def _apart(members: DataFrame, marks: DataFrame, similarity: float, closest: int | None) -> DataFrame:
    """Pairs ``doc_id``, ``hub`` that share a bucket, have different labels and may be similar
    by their marks; for each document of a block all of them, or the ``closest`` ones.

    One of two documents with different labels is outside the most common label of the bucket,
    so only such documents are compared with the others.
    """
    labelled = members.groupBy("key", "label").agg(F.count("*").alias("n"))
    about = labelled.groupBy("key").agg(F.max_by("label", F.struct("n", "label")).alias("common"), F.sum("n").alias("n"), F.max("n").alias("inside"))
    blocks = lambda n: F.ceil(n / BLOCK)
    about = about.select("key", "common", blocks(F.col("n") - F.col("inside")).alias("rows"), blocks(F.col("n")).alias("columns"))
    members = members.join(about, "key").join(marks, "doc_id")
    # Each document outside meets all blocks of the bucket, and each document the few blocks of those outside.
    own = lambda parts: F.pmod(F.xxhash64("doc_id"), parts)
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    columns = ["key", "row", "column", "doc_id", "label", "runs", "mark"]
    rows = members.where("label <> common").withColumn("row", own("rows")).withColumn("column", every("columns")).select(columns)
    others = members.withColumn("column", own("columns")).withColumn("row", every("rows")).select(columns).toDF(*columns)
    keys = columns[:3]
    pairs = rows.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(_near_marks(similarity, closest), "doc_id long, hub long")
    return pairs.distinct()


def _near_marks(similarity: float, closest: int | None):
    """Pairs of one block whose marks allow them to be similar."""
    fields = arrow_schema("doc_id long, hub long")

    def columns(table: pa.Table) -> list[np.ndarray]:
        marks = np.frombuffer(b"".join(table.column("mark").to_pylist()), np.uint64).reshape(table.num_rows, -1)
        return [*(table.column(name).to_numpy() for name in ("doc_id", "label", "runs")), marks]

    def compare(rows: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and others.num_rows:
            ids, labels, runs, marks = columns(others)
            for doc_id, label, size, mark in zip(*columns(rows), strict=True):
                differ = np.bitwise_count(marks ^ mark).sum(axis=1, dtype=np.int64)
                # Similar texts share at least similarity / (1 + similarity) of their runs taken together.
                allowed = (runs + size) * (1 - similarity) / (1 + similarity) + 1e-6
                near = np.flatnonzero((differ <= allowed) & (np.abs(runs - size) <= allowed) & (labels != label))
                if closest is not None:
                    near = near[np.argsort(differ[near], kind="stable")[:closest]]
                found += [(max(doc_id, other), min(doc_id, other)) for other in ids[near]]
        return pa.Table.from_batches([as_batch(found, fields)])

    return compare


def _similar(pairs: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    hashes = WordHashes()

    def align(hubs, others, hub_texts, other_texts):
        last, hub_runs = None, None
        for hub, other, hub_text, text in zip(hubs, others, hub_texts, other_texts, strict=True):
            if hub != last:
                last, hub_runs = hub, shingles(hub_text, words, hashes)
            if aligned_share(hub_runs, shingles(text, words, hashes), similarity) >= similarity:
                yield other, hub

    both = pairs.join(texts.withColumnRenamed("text", "other_text"), "doc_id").join(
        texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text")), "hub"
    )
    return map_rows(both.select("hub", "doc_id", "hub_text", "other_text"), align, "a long, b long")
