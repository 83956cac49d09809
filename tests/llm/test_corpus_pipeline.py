"""Each stage of the corpus pipeline on odd rows, and all of them together. All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from starlayer.config import new_work_dir

WORDS = {
    "en": "the of and water house with morning green letter walks under bridge never seen before stone".split(),
    "de": "der und nicht wasser haus mit morgen gruen brief geht unter bruecke niemals gesehen vorher stein".split(),
}
SCHEMA = (
    "doc_id long, text string, lang string, source string, score string, n_words string, id string, copy string, "
    "digest string, document string, runs string, size string"
)
EXTRA = tuple(f"own {n}" for n in range(8))


def _text(seed: int, lang: str, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "", "s", "en"]) for _ in range(n))


QUESTION = _text(999, "en", 30)
ROWS = [(i, _text(i, ("en", "de")[i % 2]), ("en", "de")[i % 2], ["a", "b", None][i % 3]) for i in range(60)]
ODD = [
    (100, ROWS[4][1], "en", "a"), (101, QUESTION + " " + _text(7, "en", 40), "en", "a"), (102, "", "en", "a"), (103, None, None, None),
    (104, "12 34 ½ !", "en", "b"), (None, _text(500, "en"), "en", "b"), ROWS[0], ROWS[0],
]


@pytest.fixture(scope="module")
def tables(spark):
    folder = new_work_dir(spark, "corpus-test")
    rows = [(*row, *EXTRA) for row in ROWS + ODD]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", QUESTION), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _ids(spark, tables, stage) -> list:
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = stage(spark, docs, tables)
    assert kept.columns == docs.columns
    found = kept.collect()
    assert all(tuple(r)[4:] == EXTRA for r in found)
    assert stage(spark, docs.limit(0), tables).isEmpty()
    return sorted((-1 if r.doc_id is None else r.doc_id) for r in found)


EVERY = sorted([i for i, *_ in ROWS] + [100, 101, 102, 103, 104, -1, 0, 0])


def test_languages(spark, tables):
    assert _ids(spark, tables, pipeline.keep_known_languages) == [i for i in EVERY if i not in (102, 103, 104)]


def test_near_duplicates(spark, tables):
    kept = _ids(spark, tables, pipeline.keep_one_of_near_duplicates)
    assert kept == sorted({*EVERY} - {100})


def test_benchmark_copies(spark, tables):
    assert _ids(spark, tables, pipeline.drop_benchmark_copies) == [i for i in EVERY if i != 101]


def test_mixing(spark, tables):
    taken = _ids(spark, tables, pipeline.mix_to_targets)
    assert set(taken) <= {*EVERY} - {102, 103}
    assert max(taken.count(i) for i in range(1, 60)) <= 2


def test_all_stages(spark, tables):
    found = pipeline.run(spark, tables).collect()
    ids = {r.doc_id for r in found}
    assert ids and not ids & {100, 101, 102, 103, 104}
    assert sum(r.n_tokens for r in found) == max(r.start + r.n_tokens for r in found)
