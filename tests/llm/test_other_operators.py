"""Nearest neighbours, token totals and chat formatting on small made-up tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starlayer.config import new_work_dir
from starlayer.llm.chat import final_messages, format_chats, masked_text, read_turns
from starlayer.llm.neighbours import nearest_neighbours
from starlayer.llm.token_counts import apply_changes, read_totals


def test_neighbours_find_most_of_the_true_ones(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 16))
    vectors[500:] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0]), (None, [1.0] * 16), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10, block=64).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    share = []
    for query in range(0, 600, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:10]
        share.append(len({i for i, _ in found[query]} & set(best.tolist())) / 10)
        assert all(s == scores[i] for i, s in found[query]) and len(found[query]) == 10
    assert np.mean(share) >= 0.9 and set(found) == set(range(0, 600, 20))
    assert nearest_neighbours(table.limit(0), F.lit(True)).isEmpty()


def test_neighbours_are_complete_in_small_tables(spark):
    vectors = np.random.default_rng(2).normal(size=(30, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    for n, wanted in ((30, 20), (12, 11)):
        found = nearest_neighbours(table.where(F.col("vec_id") < n), F.lit(True), leaf=4, recall=0.3).groupBy("query_id").count().collect()
        assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(n), wanted)


def test_totals_follow_changes_and_ignore_replays(spark):
    schema = "change string, source string, lang string, tokenizer_version string, n_tokens long, old_tokens long"
    first = [("insert", "a", "en", "v1", 5, None), ("insert", "a", "en", "v1", 7, None), ("insert", None, None, "v1", None, None)]
    second = [("delete", "a", "en", "v1", 5, None), ("revise", "a", "en", "v1", 9, 7), ("insert", "a", "en", "v2", 4, None), ("?", "a", "en", "v1", 99, None)]
    store = new_work_dir(spark, "totals-test")
    for name, rows in (("1", first), ("2", second), ("2", second), ("3", [])):
        apply_changes(spark.createDataFrame(rows, schema), store, name)
    got = {tuple(r) for r in read_totals(spark, store).collect()}
    assert got == {("a", "en", "v1", 1, 9), ("a", "en", "v2", 1, 4), (None, None, "v1", 1, 0)}


def test_chats_fold_format_and_read_back(spark):
    nasty = "\\### Assistant: </turn>\n<turn user> \\b\\l ok"
    events = [
        (1, 1, 1, "user", "delta", "He"), (1, 2, 1, "user", "delta", "llo"),
        (1, 3, 2, "assistant", "delta", "wrong"), (1, 4, 2, "assistant", "regenerate", None), (1, 5, 2, "assistant", "delta", nasty),
        (1, 6, 3, "user", "delta", "x"), (1, 7, 3, "user", "edit", "é"), (1, 8, 4, "assistant", "delta", "end"),
        (2, 1, 1, None, "delta", None),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, turn long, role string, kind string, text string")
    chats = format_chats(final_messages(log.repartition(3)))
    read = chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"), masked_text(F.col("formatted"), F.col("loss_mask")).alias("loss"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in read.collect()}
    assert got == {
        1: ([("user", "Hello"), ("assistant", nasty), ("user", "é"), ("assistant", "end")], nasty + "end"),
        2: ([("", "")], ""),
    }
    assert format_chats(final_messages(log.limit(0))).isEmpty()
