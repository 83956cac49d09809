"""Differences between sources against plain Python. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from starlayer.llm import source_divergence as module
from starlayer.llm.source_divergence import UNIT, CountTrees, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, value string, term string"


def _plain(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, held, out = defaultdict(Counter), defaultdict(Counter), []
    for _, text, lang, source, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in {lang for lang, _ in counts}:
        kept = [term for term, n in held[lang].items() if n >= least]
        sources = {source: {t: found[t] for t in kept} for (own, source), found in counts.items() if own == lang}
        whole = {t: sum(found[t] for found in sources.values()) for t in kept}
        share = lambda found: {t: 1 + UNIT * (n + 2) // (sum(found.values()) + 2 * len(kept)) for t, n in found.items()}
        shares, every = {source: share(found) for source, found in sources.items()}, share(whole)
        for source, own in shares.items():
            pairs = [(-sum(apart(own[t], shares[o][t]) for t in kept), o.encode()) for o in shares if o != source]
            terms = [(-apart(own[t], every[t]), t.encode()) for t in kept if sources[source][t] and own[t] > every[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(out)


def _rows() -> list[tuple]:
    draw = random.Random(4)
    words = ["Ärger", "ärger", "a_b", "x9y", *(chr(97 + i % 26) * (i // 26 + 1) for i in range(90))]
    rows = []
    for doc_id in range(120):
        lang, source = draw.choice(["en", "de", None, ""]), draw.choice(["s0", "s1", "é", "z", None])
        rows.append((doc_id, " ".join(draw.choices(words[: 20 + 15 * (doc_id % 6)], k=draw.randrange(60))), lang, source, "x", "y"))
    rows += [(None, None, "en", "none", "x", "y"), (200, "", "lone", "a", "x", "y"), (201, "rare", "lone", "b", "x", "y"), rows[0], rows[0]]
    return rows


def test_divergence_matches_plain_python(spark, monkeypatch):
    rows = _rows()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(map(tuple, source_divergence(documents, 5, 4).collect())) == _plain(rows, 5, 4)
    # Small trees and small groups of sources give the same sums.
    monkeypatch.setattr(module, "DEPTH", 3)
    monkeypatch.setattr(module, "SOURCES_AT_ONCE", 2)
    assert sorted(map(tuple, source_divergence(documents, 5, 4).collect())) == _plain(rows, 5, 4)
    assert source_divergence(documents.limit(0)).isEmpty()


def test_equal_subtrees_are_one_node():
    counts = np.array([[1, 0, 0, 0, 1, 0, 0, 0], [0, 0, 0, 0, 1, 0, 0, 0]])
    trees = CountTrees(counts)
    assert [len(level) for level in trees.levels] == [2, 2, 2, 2]
    shares = np.array([10, 40]), np.array([20, 70])
    plain = sum((int(p) - int(q)) ** 2 // int(p + q) for p, q in zip(shares[0][counts[0]], shares[1][counts[1]], strict=True))
    assert trees.difference(0, 1, *shares) == plain
