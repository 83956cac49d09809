"""Removing passages that repeat across documents, with prefix-partitioned suffix trees.

A passage repeats if a window of ``window`` consecutive words also starts in a document
with a smaller id. Suffixes need comparing only where that can be:

1. Each window has an anchor, its smallest run of ``prefix`` words in a fixed random
   order. Neighbouring windows share their anchor and form a stretch. Equal windows have
   equal anchors, so anchors found in one document alone are left out at once.
2. Equal stretches are merged: all but the first document's are repeats as they stand.
3. The first ones go, with their words, to the group of their anchor's prefix. Groups are
   gathered up to a bounded number of words, and one suffix tree is built over them, as
   sorted suffixes. A node ``window`` words deep holds the suffixes that share that many
   words; all of them repeat but those of its smallest document.
4. A prefix with too many different stretches for a tree is lengthened to the whole
   window, whose smallest document an ordinary aggregation finds.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.config import new_work_dir
from starlayer.llm.batches import arrow_schema, as_batch, columns_of, map_rows
from starlayer.llm.words import WordHashes, plain_words, run_hashes

_STRETCHES = "doc_id long, row long, starts array<int>, sizes array<int>, anchors array<long>, contents array<long>"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def stretches(words: np.ndarray, window: int, prefix: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and anchor of each stretch of windows with one anchor."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    anchors = sliding_least(run_hashes(words, prefix), window - prefix + 1)
    starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    return starts, np.diff(np.append(starts, len(anchors))), anchors[starts]


def suffix_nodes(words: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix, the node of the suffix tree that lies ``depth`` words deep on its
    path, as its rank among those nodes. Suffixes are sorted by doubling prefixes.
    """
    ranks, width, nodes, done, rest = np.unique(words, return_inverse=True)[1], 1, None, 0, depth
    n = len(words) - depth + 1

    def joined(a, b):
        return np.unique(a * np.int64(len(words) + 1) + b, return_inverse=True)[1]

    while rest:
        if rest & 1:
            part = ranks[done : done + n]
            nodes = part if nodes is None else joined(nodes, part)
            done += width
        rest >>= 1
        if rest:
            ranks = joined(ranks[:-width], ranks[width:])
            width *= 2
    return nodes


def repeated_suffixes(parts: list[np.ndarray], docs: np.ndarray, window: int) -> list[np.ndarray]:
    """For each part (the words of a stretch) the windows that also start in a part of a
    smaller document.
    """
    lengths = np.array([len(p) for p in parts])
    owner = np.repeat(np.arange(len(parts)), lengths)
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    nodes = suffix_nodes(np.concatenate(parts), window)
    place = np.arange(len(nodes))
    inside = np.flatnonzero(place - starts[owner[place]] <= lengths[owner[place]] - window)
    order = inside[np.argsort(nodes[inside], kind="stable")]
    fresh = np.flatnonzero(np.append(True, np.diff(nodes[order]) != 0))
    least = np.repeat(np.minimum.reduceat(docs[owner[order]], fresh), np.diff(np.append(fresh, len(order))))
    repeated = np.sort(order[docs[owner[order]] > least])
    return np.split(repeated - starts[owner[repeated]], np.searchsorted(owner[repeated], np.arange(1, len(parts))))


def remove_repeats(
    documents: DataFrame,
    window: int = 50,
    prefix: int = 8,
    tree_words: int = 1_000_000,
    most_stretches: int = 5_000,
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left,
    joined by blanks, as UTF-8.

    Words are separated by ASCII white space and compared unchanged. A NULL text has no
    words. Documents with a NULL ``doc_id`` have no order: they lose nothing and take
    nothing from others. Rows that repeat a ``doc_id`` don't count as each other's repeats.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("row"),
        F.col("text").cast("binary").alias("text"),
    )
    folder = new_work_dir(documents.sparkSession, "repeats")
    found = _shared_stretches(texts, window, prefix, f"{folder}/stretches")
    firsts = found.groupBy("anchor", "content").agg(F.min("doc_id").alias("first"))
    kinds = firsts.groupBy("anchor").agg(F.count("*").alias("kinds"))
    judged = found.join(firsts, ["anchor", "content"]).join(kinds, "anchor")
    judged.write.parquet(f"{folder}/judged")
    judged = documents.sparkSession.read.parquet(f"{folder}/judged")

    copied = judged.where("doc_id > first").select("doc_id", "row", "start", (F.col("start") + F.col("size") + window - 1).alias("end"))
    open_rows = judged.where("doc_id = first AND kinds > 1")
    wanted = open_rows.groupBy("doc_id", "row").agg(
        F.collect_list(F.struct("start", "size", "anchor", (F.col("kinds") > most_stretches).alias("many"))).alias("wanted")
    )
    # Both joins read this one exchange of the texts.
    dealt = texts.repartition("doc_id", "row")
    parts = _cut(dealt.join(wanted, ["doc_id", "row"], "left"), window)
    removed = (
        copied.unionByName(_tree_repeats(parts.where("NOT many"), window, tree_words))
        .unionByName(_window_repeats(parts.where("many"), window))
        .groupBy("doc_id", "row")
        .agg(F.collect_list(F.struct("start", "end")).alias("removed"))
    )
    return _keep(dealt.join(removed, ["doc_id", "row"], "left"))


def _shared_stretches(texts: DataFrame, window: int, prefix: int, path: str) -> DataFrame:
    """The stretches of all documents whose anchor is found in more than one document."""
    hashes = WordHashes()

    def describe(ids, rows, bodies):
        for doc_id, row, text in zip(ids, rows, bodies, strict=True):
            words = hashes.of(plain_words(text))
            starts, sizes, anchors = stretches(words, window, prefix)
            if len(starts):
                contents = [
                    xxhash.xxh3_64_intdigest(words[a : a + n + window - 1].tobytes()) - (1 << 63)
                    for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)
                ]
                yield doc_id, row, starts.tolist(), sizes.tolist(), anchors.view(np.int64).tolist(), contents

    described = map_rows(texts.where("doc_id IS NOT NULL AND text IS NOT NULL"), describe, _STRETCHES)
    rows = described.select("doc_id", "row", F.inline(F.arrays_zip("starts", "sizes", "anchors", "contents")))
    rows.toDF("doc_id", "row", "start", "size", "anchor", "content").write.parquet(path)
    rows = texts.sparkSession.read.parquet(path)
    shared = rows.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    return rows.join(shared.where("low < high").select("anchor"), "anchor")


def _cut(texts: DataFrame, window: int) -> DataFrame:
    """The wanted stretches with the hashes of their words."""
    hashes = WordHashes()

    def cut(ids, rows, bodies, wanted):
        for doc_id, row, text, places in zip(ids, rows, bodies, wanted, strict=True):
            if places:
                words = hashes.of(plain_words(text))
                for p in places:
                    part = words[p["start"] : p["start"] + p["size"] + window - 1]
                    yield doc_id, row, p["start"], p["anchor"], p["many"], part.tobytes()

    return map_rows(
        texts.select("doc_id", "row", "text", "wanted"),
        cut,
        "doc_id long, row long, start int, anchor long, many boolean, words binary",
    )


def _tree_repeats(parts: DataFrame, window: int, tree_words: int) -> DataFrame:
    """Repeats found by suffix trees over groups of whole prefixes."""
    schema = "doc_id long, row long, start int, end int"
    fields = arrow_schema(schema)

    def grow(batches):
        group, size, last = [], 0, None
        for columns in columns_of(batches):
            for part in zip(*columns, strict=True):
                if size >= tree_words and part[3] != last:
                    yield as_batch(_tree_rows(group, window), fields)
                    group, size = [], 0
                group.append(part)
                size += len(part[4]) // 8
                last = part[3]
        if group:
            yield as_batch(_tree_rows(group, window), fields)

    grouped = parts.select("doc_id", "row", "start", "anchor", "words").repartition("anchor").sortWithinPartitions("anchor")
    return grouped.mapInArrow(grow, schema)


def _tree_rows(group: list[tuple], window: int) -> list[tuple]:
    words = [np.frombuffer(part[4], np.uint64) for part in group]
    found = repeated_suffixes(words, np.array([part[0] for part in group]), window)
    rows = []
    for (doc_id, row, start, _, _), places in zip(group, found, strict=True):
        if len(places):
            gaps = np.flatnonzero(np.diff(places) > window) + 1
            for run in np.split(places, gaps):
                rows.append((doc_id, row, start + int(run[0]), start + int(run[-1]) + window))
    return rows


def _window_repeats(parts: DataFrame, window: int) -> DataFrame:
    """Repeats of prefixes with too many stretches: each window is its own prefix."""

    def describe(ids, rows, starts, words):
        for doc_id, row, start, part in zip(ids, rows, starts, words, strict=True):
            part = np.frombuffer(part, np.uint64)
            for at in range(len(part) - window + 1):
                yield doc_id, row, start + at, xxhash.xxh3_128_digest(part[at : at + window].tobytes())

    windows = map_rows(parts.select("doc_id", "row", "start", "words"), describe, "doc_id long, row long, start int, key binary")
    firsts = windows.groupBy("key").agg(F.min("doc_id").alias("first"))
    later = windows.join(firsts, "key").where("doc_id > first")
    return later.select("doc_id", "row", "start", (F.col("start") + window).alias("end"))


def _keep(texts: DataFrame) -> DataFrame:
    def keep(ids, bodies, removed):
        for doc_id, text, spans in zip(ids, bodies, removed, strict=True):
            words, kept, at = plain_words(text), [], 0
            for span in sorted((s["start"], s["end"]) for s in spans or ()):
                kept += words[at : max(at, span[0])]
                at = max(at, span[1])
            kept += words[at:]
            yield doc_id, len(words), len(words) - len(kept), b" ".join(kept)

    return map_rows(texts.select("doc_id", "text", "removed"), keep, "doc_id long, n_words long, n_removed long, kept binary")
