"""Aligned tokens of two tokenizers against a walk over all bytes. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlayer.llm import token_alignment
from starlayer.llm.token_alignment import TokenAligner, align_tokenizers, diagonal_runs, token_groups

SCHEMA = "doc_id long, text string, n_a string, block string"


@pytest.fixture(scope="module")
def tokenizers() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def _texts() -> list[tuple[int | None, str | None]]:
    draw = random.Random(3)
    words = ["the", "alignment", "of", "tokenizers", "über", "naïve", "数据", "x1y2", "Tokenization,", "don't", "🙂", "end."]
    prose = [" ".join(draw.choices(words, k=n)) for n in (1, 5, 40, 3000)]
    odd = ["two  blanks", " in front", "behind ", "a\nb\n\nc", "\n", "<|endoftext|> </s> <0x0A>", "a ▁ b", "x\ty", "", None, "1" * 500, "é"]
    return [*enumerate(prose + odd + prose[:2]), (None, prose[1])]


def _walk(aligner: TokenAligner, text: str | None) -> tuple[list, list]:
    """Groups and links, found by the bytes that each token covers."""
    a = aligner.bpe.encode(" " + text, add_special_tokens=False).ids if text else []
    b = aligner.pieces.encode(text) if text else []
    wanted = f" {text}".encode()
    if not text or any(b"".join(table[i] for i in ids) != wanted for table, ids in ((aligner.bytes_a, a), (aligner.bytes_b, b))):
        return [], []
    owner_a = [n for n, i in enumerate(a) for _ in aligner.bytes_a[i]]
    owner_b = [n for n, i in enumerate(b) for _ in aligner.bytes_b[i]]
    links = sorted(set(zip(owner_a, owner_b, strict=True)))
    groups, last = [], None
    for at, (i, j) in enumerate(zip(owner_a, owner_b, strict=True)):
        if at == 0 or (owner_a[at - 1] != i and owner_b[at - 1] != j):
            groups.append(([], []))
        for side, owner, ids, n in ((0, owner_a, a, i), (1, owner_b, b, j)):
            if at == 0 or owner[at - 1] != n:
                groups[-1][side].append(ids[n])
        last = at
    assert last == len(wanted) - 1
    return groups, [(a[i], b[j]) for i, j in links]


def test_groups_and_counts_match_a_walk_over_the_bytes(spark, tokenizers):
    aligner, rows = TokenAligner(*tokenizers), _texts()
    walked = [(doc_id, *_walk(aligner, text)) for doc_id, text in rows]
    pairs = Counter(link for *_, links in walked for link in links)
    most = {b: max(n for (_, other), n in pairs.items() if other == b) for _, b in pairs}
    written = lambda groups: ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
    wanted = Counter(
        (
            doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(pairs[link] == most[link[1]] for link in links), sum(pairs[link] for link in links),
            hashlib.sha256(written(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, groups, links in walked
    )
    documents = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).repartition(3)
    assert Counter(map(tuple, align_tokenizers(documents, *tokenizers).collect())) == wanted
    assert Counter(map(tuple, align_tokenizers(documents, *tokenizers, links_at_once=50).collect())) == wanted
    found = token_groups(documents, *tokenizers).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: [(g.a, g.b) for g in r.groups] for r in found} == {i: groups for i, groups, _ in walked if i is not None}
    assert align_tokenizers(documents.limit(0), *tokenizers).isEmpty()
    assert align_tokenizers(documents.where(F.length("text") == 0), *tokenizers).drop("doc_id").collect() == [(0, 0, 0, 0, 0, 0, "")]


def test_places_of_many_pairs_are_packed_whole():
    packed = token_alignment._pack_places(np.array([70_000, 3], np.uint32))
    assert np.frombuffer(packed, f"<u{packed[0]}", offset=1).tolist() == [3, 70_000]


def test_runs_cover_every_overlap():
    draw = np.random.default_rng(5)
    for last in (1, 2, 30, 400):
        for share in (0.1, 0.5, 0.95):
            both = draw.random(last) < share
            ends = [np.flatnonzero((both | (draw.random(last) < 0.3)) | (np.arange(last) == last - 1)) + 1 for _ in range(2)]
            runs = diagonal_runs(*ends)
            found = [(i + k, j + k) for i, j, n, _ in runs.tolist() for k in range(n)]
            owners = [np.searchsorted(e, np.arange(last), side="right") for e in ends]
            assert found == sorted(set(zip(*(o.tolist() for o in owners), strict=True)))
