"""Change tables and the streams that consume them.

* An append-only change table records every row a job emits, tagged with the kind
  of write (``append`` for new rows, ``overwrite`` for a write that sends rows again) and a
  commit id. ``append_loads`` finds out by itself which loads do so. Readers stream the
  table's new files; skipping non-append writes passes on new rows only.
* ``run_rules_stage`` streams such rows through named quality rules into an
  append-only stage table, and stores the failures per rule and micro-batch.
* ``run_scd2_stream`` folds a stream of changes into a type-2 dimension. Each
  micro-batch is appended to the dimension's own change log, and the history of
  the keys it touches is rebuilt from the whole log, so late, replayed or
  re-batched changes give the same history as one batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starlayer.operators.quality import ALL_RULES, Rules, failure_metrics, keep_passing
from starlayer.operators.scd import scd2_history
from starlayer.operators.versions import latest_per_key
from starlayer.sources.tables import SnapshotTable, list_committed, path_exists

WRITE_OP_COL = "_write_op"
COMMIT_COL = "_commit_id"
CHANGE_COLUMNS = (WRITE_OP_COL, COMMIT_COL)


def append_changes(df: DataFrame, change_root: str, write_op: str = "append", part: str | None = None) -> str:
    """Append ``df`` to the change table at ``change_root`` as one commit.

    A named ``part`` is a folder of its own; writing it again, after a stop in the middle
    of the first write, replaces what was left there."""
    commit = uuid.uuid4().hex
    tagged = df.withColumns({WRITE_OP_COL: F.lit(write_op), COMMIT_COL: F.lit(commit)})
    if part is None:
        tagged.write.mode("append").parquet(change_root)
    else:
        tagged.write.mode("overwrite").parquet(f"{change_root}/{part}")
    return commit


def append_loads(df: DataFrame, change_root: str, load_col: str, key_cols: Sequence[str], part: str) -> None:
    """Append ``df`` to the folder ``part`` of the change table, one write for each load.

    A load is all rows with one value of ``load_col``; loads apply in rising order, after
    those of all other parts. One that holds a key of an earlier load, whatever its other
    values, changes existing rows, so the whole load is marked ``overwrite``; the others are
    marked ``append``. A key with a NULL column equals no other. Repeats within a load change
    nothing. Writing a part again gives the same marks.
    """
    spark, key_cols = df.sparkSession, list(key_cols)
    present = reduce(and_, [F.col(c).isNotNull() for c in key_cols])
    keys = df.where(present).select(*key_cols, F.col(load_col).alias("__sl_load")).distinct()
    first = keys.groupBy(*key_cols).agg(F.min("__sl_load").alias("__sl_first"))
    rewriting = keys.join(first, key_cols).where("__sl_load > __sl_first").select("__sl_load")
    if earlier := [f"{change_root}/{name}" for name in list_committed(spark, change_root) if name != part]:
        stored = spark.read.schema(df.select(*key_cols).schema).parquet(*earlier)
        rewriting = rewriting.unionByName(keys.join(stored, key_cols, "left_semi").select("__sl_load"))
    marked = df.join(rewriting.distinct(), F.col(load_col).eqNullSafe(F.col("__sl_load")), "left")
    kind = F.when(F.col("__sl_load").isNull(), "append").otherwise("overwrite")
    commit = F.concat_ws(" ", F.lit(uuid.uuid4().hex), F.col(load_col).cast("string"))
    marked = marked.withColumns({WRITE_OP_COL: kind, COMMIT_COL: commit}).drop("__sl_load")
    # Files of full size: streams take whole files, so many small ones would make many micro-batches.
    marked.hint("rebalance").write.mode("overwrite").parquet(f"{change_root}/{part}")


#: Files that one micro-batch of a change stream takes, so that a backlog comes in parts.
FILES_A_BATCH = 1_000


def stream_changes(
    spark: SparkSession, change_root: str, skip_change_commits: bool = True, files_a_batch: int = FILES_A_BATCH
) -> DataFrame:
    """Stream the rows of a change table as its files appear, ``files_a_batch`` at a time.

    With ``skip_change_commits`` only rows of ``append`` writes pass; rows that a
    job re-emitted (``overwrite``) are skipped, so consumers see each row once.
    """
    schema = spark.read.option("recursiveFileLookup", "true").parquet(change_root).schema
    reader = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    stream = reader.option("maxFilesPerTrigger", str(files_a_batch)).schema(schema).parquet(change_root)
    if skip_change_commits:
        stream = stream.where(F.col(WRITE_OP_COL) == "append")
    return stream.drop(*CHANGE_COLUMNS)


def expose_stream_view(spark: SparkSession, table_path: str, view_name: str) -> DataFrame:
    """Register the appended rows of a Parquet table as a streaming temp view."""
    schema = spark.read.option("recursiveFileLookup", "true").parquet(table_path).schema
    reader = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    stream = reader.schema(schema).parquet(table_path)
    stream.createOrReplaceTempView(view_name)
    return stream


def run_rules_stage(
    source: DataFrame,
    rules: Rules,
    stage_path: str,
    counts_path: str,
    checkpoint: str,
    name: str = "rules_stage",
    most_batches: int | None = None,
) -> None:
    """Append the rows of the ``source`` stream that pass every rule to ``stage_path``, and
    how many rows failed each rule to ``counts_path``.

    Runs until all available input is consumed, or stops after ``most_batches`` micro-batches;
    the next run then goes on with the rest. Each micro-batch has a folder of its own in
    both tables. A batch that is tried again after a stop keeps what was completed and
    replaces what was half-written, so a restarted stream adds and counts no row twice.
    """
    spark = source.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        counts, stage = (f"{path}/batch-{batch_id:09d}" for path in (counts_path, stage_path))
        if not path_exists(spark, f"{stage}/_SUCCESS"):
            # One read of the batch: failures are counted while the kept rows are written.
            seen = Observation()
            keep_passing(batch.observe(seen, *failure_metrics(rules)), rules).write.mode("overwrite").parquet(stage)
            failed = seen.get
        elif not path_exists(spark, f"{counts}/_SUCCESS"):
            failed = batch.agg(*failure_metrics(rules)).first().asDict()
        else:
            return
        rows = [(batch_id, rule, failed.get(rule, 0)) for rule in (*rules, ALL_RULES)]
        spark.createDataFrame(rows, "batch INT, rule STRING, failed_rows BIGINT").coalesce(1).write.mode("overwrite").parquet(counts)

    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    run_batches(writer.queryName(f"{name}_{uuid.uuid4().hex[:8]}"), most_batches)


def run_batches(writer: DataStreamWriter, most_batches: int | None = None) -> None:
    """Run a stream until it has read all input there is, or for ``most_batches`` micro-batches.

    It is only stopped between two micro-batches: with a trigger of a day, a started stream runs
    one of them and then waits.
    """
    if most_batches is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    for _ in range(most_batches):
        query = writer.trigger(processingTime="1 day").start()
        try:
            while query.status["message"] != "Waiting for next trigger":
                query.awaitTermination(0.1)
        finally:
            query.stop()


def run_scd2_stream(
    spark: SparkSession,
    source: DataFrame,
    table: SnapshotTable,
    log_root: str,
    checkpoint: str,
    key_cols: Sequence[str],
    sequence_col: str,
    tracked_cols: Sequence[str],
    on_commit: Callable[[str], None] | None = None,
    name: str = "scd2",
    precedence: Sequence[str] = (),
) -> None:
    """Fold the ``source`` change stream into the type-2 ``table``.

    For each micro-batch: validate the touched keys' history (two different changes
    with one sequence value raise, leaving table and log unchanged), append the batch
    to the change log, rebuild those keys' history from the log and store a new
    snapshot with the other keys unchanged. ``on_commit`` gets each new snapshot path.

    With ``precedence``, rows with one key and sequence value are versions of one change. The
    one that is greatest in those columns, compared from left to right, holds, whenever it
    comes; so a correction changes the history behind it.
    """
    key_cols, tracked_cols = list(key_cols), list(tracked_cols)
    columns = [*key_cols, sequence_col, *tracked_cols, *precedence]

    def history(changes: DataFrame) -> DataFrame:
        if precedence:
            changes = changes.withColumn("__sl_version", F.struct(*precedence))
            changes = latest_per_key(changes, [*key_cols, sequence_col], "__sl_version")
        return scd2_history(changes, key_cols, sequence_col, tracked_cols)

    def logged() -> DataFrame | None:
        if not path_exists(spark, log_root):
            return None
        # The schema is given, as a stop in the first write leaves a folder without data.
        return spark.read.schema(source.select(*columns).schema).parquet(log_root).select(*columns)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*columns).persist()
        try:
            touched = rows.select(*key_cols).distinct()
            before = logged()
            candidate = rows if before is None else before.join(touched, key_cols, "left_semi").unionByName(rows)
            history(candidate)  # raises on conflicts
            rows.write.mode("overwrite").parquet(f"{log_root}/batch={batch_id}")
        finally:
            rows.unpersist()
        log = logged()
        touched = log.join(spark.read.parquet(f"{log_root}/batch={batch_id}").select(*key_cols).distinct(), key_cols, "left_semi")
        rebuilt = history(touched)
        current = table.read(spark)
        if current is None:
            updated = rebuilt
        else:
            keys = rebuilt.select(*key_cols).distinct()
            updated = current.join(keys, key_cols, "left_anti").unionByName(rebuilt)
        path = table.write(spark, updated)
        if on_commit:
            on_commit(path)

    query = (
        source.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:8]}")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
