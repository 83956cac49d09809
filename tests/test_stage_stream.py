"""The rules stage stream: kept rows plus dropped rows equal the input, failures are
counted per rule, and a restarted stream adds no row twice."""

from __future__ import annotations

from starlayer.streaming.changes import append_changes, append_loads, run_rules_stage, stream_changes

RULES = {"rule1": "product_id IS NOT NULL", "rule2": "product_name IS NOT NULL"}
SCHEMA = "product_id long, product_name string"


def test_stage_counts_and_restart(spark, scratch):
    changes, stage, counts, checkpoint = (f"{scratch}/{n}" for n in ("changes", "stage", "counts", "cp"))
    stored = spark.read.option("recursiveFileLookup", "true")

    def run(checkpoint=checkpoint):
        run_rules_stage(stream_changes(spark, changes), RULES, stage, counts, checkpoint, name="test_stage")
        kept = sorted((r.product_id, r.product_name) for r in stored.parquet(stage).collect())
        failed = stored.parquet(counts).groupBy("rule").sum("failed_rows").collect()
        return kept, {r[0]: r[1] for r in failed}

    append_changes(spark.createDataFrame([(1, "a"), (None, "b"), (2, None), (1, "a")], SCHEMA), changes)
    first = [(1, "a"), (1, "a")], {"rule1": 1, "rule2": 1, "all": 2}
    assert run() == first
    assert run() == first
    # A new checkpoint tries the finished batch again, as after a stop before its commit.
    assert run(f"{scratch}/cp2") == first
    # Had it stopped before the failures were stored, they are counted again.
    other = f"{scratch}/counts-again"
    run_rules_stage(stream_changes(spark, changes), RULES, stage, other, f"{scratch}/cp3")
    assert {r.rule: r.failed_rows for r in stored.parquet(other).collect()} == first[1]
    assert run() == first
    append_changes(spark.createDataFrame([(3, "c"), (None, None)], SCHEMA), changes)
    # Rows re-emitted by a rewrite are skipped by consumers.
    append_changes(spark.createDataFrame([(1, "a")], SCHEMA), changes, write_op="overwrite")
    assert run() == ([(1, "a"), (1, "a"), (3, "c")], {"rule1": 2, "rule2": 2, "all": 3})


def test_loads_that_send_keys_again_are_skipped_whole(spark, scratch):
    changes, schema = f"{scratch}/loads", "id long, at long, value string, load long"
    parts = {
        "a": [(1, 1, "x", 1), (1, 1, "x", 1), (None, 1, "x", 1), (2, 1, "new", 2), (1, 1, "corrected", 2), (None, 1, "x", 3), (1, 2, "x", 3)],
        "b": [(2, 1, "known from a skipped load", 4), (9, 9, "new", 4), (3, 1, "x", 5), (3, 1, "x", 6)],
    }

    def kept():
        options = {"checkpointLocation": f"{scratch}/cp", "path": f"{scratch}/out"}
        stream = stream_changes(spark, changes)
        stream.writeStream.format("parquet").options(**options).trigger(availableNow=True).start().awaitTermination()
        return sorted((tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()), key=str)

    write = lambda part: append_loads(spark.createDataFrame(parts[part], schema), changes, "load", ["id", "at"], part)
    write("a")
    first = [r for r in parts["a"] if r[3] != 2]
    assert kept() == sorted(first, key=str)
    write("b")
    assert kept() == sorted([*first, parts["b"][2]], key=str)
    write("b")  # as after a stop: the marks stay the same
    marks = spark.read.parquet(f"{changes}/b").groupBy("load").agg({"_write_op": "max"}).collect()
    assert {r[0]: r[1] for r in marks} == {4: "overwrite", 5: "append", 6: "overwrite"}


def test_a_stopped_stage_goes_on_where_it_was(spark, scratch):
    changes, stage = f"{scratch}/backlog", f"{scratch}/stage"
    for i in range(4):
        append_changes(spark.createDataFrame([(i, "a"), (None, "b")], SCHEMA).coalesce(1), changes)

    def run(most):
        stream = stream_changes(spark, changes, files_a_batch=1)
        run_rules_stage(stream, RULES, stage, f"{scratch}/counts", f"{scratch}/cp", most_batches=most)
        return spark.read.option("recursiveFileLookup", "true").parquet(stage).count()

    assert [run(1), run(2), run(None), run(None), run(1)] == [1, 3, 4, 4, 4]


def test_a_small_load_makes_one_file(spark, scratch):
    rows = spark.range(1000).selectExpr("id", "id AS at", "1L AS load").repartition(20)
    append_loads(rows, f"{scratch}/small", "load", ["id", "at"], "a")
    stored = spark.read.parquet(f"{scratch}/small/a")
    assert stored.count() == 1000
    assert len(stored.inputFiles()) == 1
