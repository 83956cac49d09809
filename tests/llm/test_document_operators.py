"""The operators on documents against brute force, with odd rows: NULLs, empty texts,
repeated rows, clashing extra columns and empty tables. All texts are made up."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlayer.config import new_work_dir
from starlayer.llm import near_duplicates
from starlayer.llm.decontaminate import benchmark_overlap
from starlayer.llm.elias_fano import EliasFano
from starlayer.llm.language import identify_language
from starlayer.llm.mixing import mix_sources
from starlayer.llm.near_duplicates import aligned_share, longest_common_order, near_duplicate_classes
from starlayer.llm.quality import score_quality
from starlayer.llm.repeats import remove_repeats
from starlayer.llm.token_files import read_token_files, write_token_files

SCHEMA = "doc_id long, text string, source string, score string, size string"


def _words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(4000)}" for _ in range(n)]


PASSAGE = _words(1, 70)
TEXTS = [
    (1, " ".join(_words(2, 30) + PASSAGE + _words(3, 30))),
    (2, " ".join(_words(4, 10) + PASSAGE[:60] + _words(5, 90))),
    (3, " ".join(PASSAGE)),
    (4, " ".join(_words(6, 200))),
    (5, " ".join(_words(6, 200)[:-1] + ["changed"])),
    (5, " ".join(_words(6, 200)[:-1] + ["changed"])),
    (6, "é, <|endoftext|> it's  two\n\n blanks\t"),
    (7, ""),
    (8, None),
    (9, "one " * 400),
    (None, " ".join(PASSAGE)),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, [None, "a", "b"][(i or 0) % 3], "x", "y") for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_repeats_match_brute_force(documents):
    window, first = 50, {}
    split = [(i, (t or "").split()) for i, t in TEXTS]
    for doc_id, words in split:
        for a in range(len(words) - window + 1) if doc_id is not None else ():
            key = tuple(words[a : a + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    wanted = []
    for doc_id, words in split:
        gone = set()
        for a in range(len(words) - window + 1) if doc_id is not None else ():
            if first[tuple(words[a : a + window])] < doc_id:
                gone |= set(range(a, a + window))
        wanted.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    key = lambda r: (r[0] is not None, r)
    for most in (5_000, 1):  # with trees, and with prefixes as long as the window
        found = remove_repeats(documents, most_stretches=most).collect()
        got = [(r.doc_id, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in found]
        assert sorted(got, key=key) == sorted(wanted, key=key)


def test_near_duplicates(documents):
    found = {(r.doc_id, r.class_id) for r in near_duplicate_classes(documents).collect()}
    assert found == {(1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (6, 6), (7, 7), (8, 8), (9, 9), (None, None)}


def test_near_duplicates_within_a_large_group_of_one_template(spark):
    template = _words(7, 300)
    texts = [template + _words(100 + i, 60) for i in range(30)]
    texts.append(texts[-1][:-1] + ["changed"])
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents, sketches=1, taken=1).collect()}
    assert found == {i: min(i, 29) for i in range(31)}


def test_near_duplicates_need_no_further_search_once_all_are_linked(spark, monkeypatch):
    searches, search = [], near_duplicates._apart
    monkeypatch.setattr(near_duplicates, "_apart", lambda *args: searches.append(1) or search(*args))
    # Texts made up for this test: one template of 200 words with a different last word.
    text = " ".join(f"word{i}" for i in range(200))
    documents = spark.createDataFrame([(i, f"{text} end{i}") for i in range(12)], "doc_id long, text string")
    assert {r.class_id for r in near_duplicate_classes(documents).collect()} == {0}
    assert not searches


def test_alignment_reaches_the_limit_wherever_the_extra_words_stand():
    runs = np.arange(100, dtype=np.uint64)
    assert aligned_share(runs, runs[20:], 0.8) == aligned_share(runs, runs[:80], 0.8) == 0.8


def test_alignment_of_texts_with_repeated_lines():
    line, rest = list(range(15)), iter(range(100, 1000))
    parts = [line + [next(rest) for _ in range(45)] for _ in range(10)]
    text = np.array(sum(parts, []), np.uint64)
    assert aligned_share(text, text[15:], 0.8) == 585 / 600
    assert aligned_share(text, np.delete(text, np.s_[60:75]), 0.8) == 585 / 600
    draw = np.random.default_rng(5)
    for _ in range(50):
        a, b = (draw.integers(0, 6, draw.integers(1, 90)).astype(np.uint64) for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in np.ndindex(len(a), len(b)):
            best[i + 1, j + 1] = best[i, j] + 1 if a[i] == b[j] else max(best[i, j + 1], best[i + 1, j])
        assert longest_common_order(a, b) == best[-1, -1]


def test_benchmark_overlap_in_one_and_many_blocks(spark, documents):
    items = [("a", " ".join(PASSAGE[5:40]).upper()), ("b", "it's TWO"), ("c", ""), ("d", None), (None, "one"), ("a", "zzz")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    results = []
    for block in (4_000_000, 40):
        rows = benchmark_overlap(documents, benchmark, block_chars=block, carry=["doc_id", "n_words"]).collect()
        results.append(sorted((r.doc_id or 0, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in rows))
        for r in rows:
            text = dict((i, t) for i, t in TEXTS).get(r.doc_id)
            for run in r.runs:
                assert len(re.findall(r"\w+", text[run.start : run.end])) == run.last - run.first
    assert results[0] == results[1] and len(results[0]) == len(TEXTS)
    hits = {r[0]: r[2:] for r in results[0]}
    assert hits[1] == (35, ["a"], True) and hits[6] == (3, ["b"], True) and hits[8] == (0, [], False)
    assert hits[9] == (400, [], True)  # copies an item that has no id


def test_mix_reaches_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (20 + i % 50), f"s{min(i % 9, 4)}") for i in range(600)] + [(None, None, None), (7, "a b", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(documents).collect()
    assert len(mixed) == len(rows) and all(r.taken <= 2 * r.size for r in mixed)
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 64
    assert abs(sum({r.source: r.target for r in mixed}.values()) - 1.5 * sum(r.size for r in mixed)) < 1
    key = lambda r: (r.doc_id or -1, r.source or "", r.taken)
    assert sorted(mix_sources(documents.repartition(5)).collect(), key=key) == sorted(mixed, key=key)


def test_token_files_give_back_every_id(spark, documents):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer, start, wanted = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted(TEXTS, key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        wanted.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    folder = new_work_dir(spark, "token-test")
    write_token_files(documents, folder, path, 2, shard_tokens=300)
    assert [tuple(r) for r in read_token_files(spark, folder).orderBy("start").collect()] == wanted


@pytest.mark.parametrize("values", [[], [5], [0, 0, 0], [-7, -7, 3, 10**12], list(range(0, 9000, 3))])
def test_elias_fano_round_trip(values):
    read, _ = EliasFano.from_buffer(EliasFano.encode(values).to_bytes())
    assert read.values().tolist() == values == [read[i] for i in range(len(read))]


def test_language_and_quality_on_held_out_texts(spark):
    syllables = {"aa": ["ba", "lo", "mi"], "bb": ["xu", "ke", "tz"]}
    draw = random.Random(3)
    rows = []
    for i in range(400):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(draw.choices(syllables[lang], k=3)) for _ in range(40)]
        good = i % 3 > 0
        rows.append((i, " ".join(words if good else words[:2] * 20), lang, int(good)))
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    odd = spark.createDataFrame([(900, None, None, None), (901, "", None, None), (902, "12 !", None, None)], known.schema)
    train, test = known.where("doc_id < 300"), known.where("doc_id >= 300").unionByName(odd)
    found = {r.doc_id: r for r in identify_language(test, train, F.col("doc_id")).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected for i, _, lang, _ in rows[300:])
    assert all(found[i].lang_pred == "und" and found[i].rejected for i in (900, 901, 902))
    scored = {r.doc_id: r for r in score_quality(test, train, F.col("doc_id")).collect()}
    assert all(scored[i].predicted == good for i, _, _, good in rows[300:])
    assert all(0 <= scored[i].score <= 1 for i in (900, 901, 902))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string, lang string, quality int, item_id long")
    for result in (
        remove_repeats(none),
        near_duplicate_classes(none),
        benchmark_overlap(none, none),
        mix_sources(none),
        identify_language(none, none, F.col("doc_id")),
        score_quality(none, none, F.col("doc_id")),
    ):
        assert result.isEmpty()
    folder = new_work_dir(spark, "token-test")
    write_token_files(none, folder, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", 2)
    assert read_token_files(spark, folder).isEmpty()
