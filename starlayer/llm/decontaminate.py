"""Benchmark decontamination with an Aho-Corasick automaton.

A document word is contaminated if it lies in a run of ``window`` consecutive words
that also stand, in this order, in a benchmark item (a shorter item counts as one
window). Every such run holds one of the item's aligned pieces of half that length,
so the automaton stores each item's words once, as pieces. A single scan of the
normalised text finds the pieces; each find is then lengthened word by word against
the item, which settles exactly whether it is part of a full window.

The automaton is rebuilt on each Python worker from a broadcast block of items of at
most ``block_chars`` characters. A larger benchmark is scanned block by block and the
finds are merged.
"""

from __future__ import annotations

import math
import re
import uuid
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.llm.batches import add_columns
from starlayer.llm.words import FOLD, folded_words
from starlayer.operators.materialize import stable

RUNS = "array<struct<first:int,last:int,start:int,end:int,item_id:string>>"
_WORD = re.compile(rb"[^ ]+")
#: The automaton of the block that this Python worker scans for.
_BUILT: dict[str, ItemMatcher] = {}


class ItemMatcher:
    """Finds the runs of words that a text shares with benchmark items."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.window = window
        self.items = [(item_id, words) for item_id, text in items if (words := folded_words(text))]
        self.automaton = ahocorasick.Automaton()
        piece = (window + 1) // 2
        places: dict[str, list[tuple[int, int]]] = {}
        for i, (_, words) in enumerate(self.items):
            size = piece if len(words) >= window else len(words)
            for at in range(0, len(words) - size + 1, size):
                places.setdefault(_joined(words[at : at + size]), []).append((i, at))
        for key, found in places.items():
            self.automaton.add_word(key, (key.count(" ") - 1, found))
        if places:
            self.automaton.make_automaton()

    def runs(self, text: bytes | None) -> tuple[int, list[tuple]]:
        """The number of words, and per shared run its first and last word (exclusive),
        its place in the original text in characters, and the item.
        """
        words = folded_words(text)
        if not words or not self.items:
            return len(words), []
        ends, found, reached = None, set(), {}
        for end, (size, places) in self.automaton.iter(_joined(words)):
            if ends is None:
                ends = list(accumulate(len(w) + 1 for w in words))
            last = bisect_right(ends, end)
            for i, at in places:
                first, diagonal = last - size, (i, last - size - at)
                if reached.get(diagonal, -1) >= last:
                    continue
                a, b = self._lengthened(words, first, last, i, at)
                reached[diagonal] = b
                if b - a >= min(self.window, len(self.items[i][1])):
                    found.add((a, b, self.items[i][0]))
        in_order = sorted(found, key=lambda r: (r[0], r[1], r[2] is not None, r[2] or ""))
        return len(words), _placed(text, in_order) if found else []

    def _lengthened(self, words, first, last, i, at):
        item, behind = self.items[i][1], at + last - first
        while first and at and words[first - 1] == item[at - 1]:
            first, at = first - 1, at - 1
        while last < len(words) and behind < len(item) and words[last] == item[behind]:
            last, behind = last + 1, behind + 1
        return first, last


def _joined(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "


def _placed(text: bytes, found: list[tuple]) -> list[tuple]:
    """Add each run's start and end in the original text, counted in characters."""
    spans = [m.span() for m in _WORD.finditer(text.translate(FOLD))]
    at = {0: 0}
    known = 0
    for cut in sorted({spans[a][0] for a, _, _ in found} | {spans[b - 1][1] for _, b, _ in found}):
        at[cut] = at[known] + len(text[known:cut].decode("utf-8", "replace"))
        known = cut
    return [(a, b, at[spans[a][0]], at[spans[b - 1][1]], item) for a, b, item in found]


#: The column that finds of several scans are joined by, named so that no column of the documents clashes.
DIGEST = "__sl_digest"


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    share: float = 0.05,
    block_chars: int = 4_000_000,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Per document: the ``carry`` columns, ``n_words``, ``n_hit`` (words inside shared windows),
    ``item_ids`` (distinct, sorted), ``runs`` (the shared runs with their places in
    the text) and ``contaminated`` (hit words reach ``share`` of all words).

    ``benchmark`` has ``item_id`` and ``text``. NULL and empty texts have no words and
    are clean; items without words match nothing; repeated rows are kept. Items without an id
    count like all others, but ``item_ids`` can't list them. Further columns are ignored.
    """
    items = benchmark.where("text IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")
    )
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(chars / block_chars) or 1
    if blocks == 1:
        found = _scan(documents, items, window, carry)
    else:
        found = _scan_blocks(documents, items, window, blocks, carry)
    hit = F.aggregate(
        "runs",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, r: F.struct(
            (a["n"] + F.greatest(F.lit(0), r["last"] - F.greatest(r["first"], a["end"]))).alias("n"),
            F.greatest(a["end"], r["last"]).alias("end"),
        ),
        lambda a: a["n"].cast("long"),
    )
    return found.withColumns(
        {"n_hit": hit, "item_ids": F.array_sort(F.array_distinct(F.array_compact(F.col("runs.item_id"))))}
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(share)))


def _scan(docs: DataFrame, items: DataFrame, window: int, carry: Sequence[str]) -> DataFrame:
    block = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in items.collect()])
    name = uuid.uuid4().hex

    def find(texts):
        matcher = _BUILT.get(name)
        if matcher is None:
            _BUILT.clear()
            matcher = _BUILT[name] = ItemMatcher([(i, bytes(t)) for i, t in block.value], window)
        for text in texts:
            yield matcher.runs(text)

    return add_columns(docs, {"text": F.col("text").cast("binary")}, find, f"n_words long, runs {RUNS}", carry)


def _scan_blocks(docs: DataFrame, items: DataFrame, window: int, blocks: int, carry: Sequence[str]) -> DataFrame:
    """Scan for one block of items after the other; equal texts share their finds."""
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    keyed = docs.withColumn(DIGEST, F.md5(F.col("text").cast("binary")))
    finds = None
    for block in range(blocks):
        found = _scan(keyed, items.where(block_of == block), window, [DIGEST]).where("size(runs) > 0")
        found = stable(found.select(DIGEST, F.explode("runs").alias("run")))
        finds = found if finds is None else finds.unionByName(found)
    runs = finds.distinct().groupBy(DIGEST).agg(F.array_sort(F.collect_list("run")).alias("runs"))
    counted = _scan(keyed, items.limit(0), window, [*carry, DIGEST]).withColumnRenamed("runs", "__sl_none")
    joined = counted.join(runs, DIGEST, "left").withColumn("runs", F.coalesce("runs", "__sl_none"))
    return joined.drop(DIGEST, "__sl_none")
