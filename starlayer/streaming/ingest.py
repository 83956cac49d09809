"""Incremental ingest of landed Parquet files into bronze.

One Structured Streaming query per dataset watches the dataset's landing folder. Spark's
file source remembers every file it has processed in the query's checkpoint, so a file is
read exactly once, even if a file of the same name lands again. Each run processes every
file available, then stops (``Trigger.AvailableNow``), so the job can run on a schedule.

The stream carries file names only; each micro-batch reads its files with Spark and fits
them to the kept schema, that of the first landed file. A value that doesn't convert to the
kept type becomes NULL and its original text goes to ``_rescued_data``, as does every value
of a column that the kept schema lacks; missing columns are NULL. ``_rescued_data`` is a
JSON object from column name to text, NULL when nothing was rescued. So no file stops the
ingest by its types or columns, and nothing that landed is lost. With ``new_columns``,
unknown columns extend the kept schema instead; rows stored earlier are NULL there.

Each micro-batch is written to its own ``batch-<id>`` folder with overwrite (rows carry the
batch id in ``ingest_batch``): if a run dies after writing but before committing the batch,
the restart replays the same files into the same folder, so nothing is doubled or lost. A
small log records, per micro-batch, how many files and rows it added.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, NumericType, StringType, StructField, StructType

from starlayer.plans.silver import INGEST_BATCH_COL, RESCUE_COL
from starlayer.sources.tables import list_children, list_files_recursive, path_exists, read_text, write_text

_ANY_AGE = "36500d"
# Fixed schema of Spark's binaryFile source; only the path is read.
_BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
#: Files of one micro-batch, whose names pass through the driver.
FILES_A_BATCH = 10_000
#: A number as text: no exponents, separators or currencies.
_PLAIN_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_FOOTERS_AT_ONCE = 16


@dataclass(frozen=True)
class IngestResult:
    dataset: str
    files: int
    rows_added: int
    batches: int


@dataclass(frozen=True)
class IngestPaths:
    """Where one dataset lands, is stored in bronze, and keeps its ingest state."""

    landing: str
    bronze: str
    state: str

    @classmethod
    def for_dataset(cls, dataset: str, landing_root: str, bronze_root: str, state_root: str) -> IngestPaths:
        check_dataset_name(dataset)
        return cls(
            landing=f"{landing_root.rstrip('/')}/{dataset}",
            bronze=f"{bronze_root.rstrip('/')}/{dataset}",
            state=f"{state_root.rstrip('/')}/{dataset}",
        )

    @property
    def checkpoint(self) -> str:
        return f"{self.state}/checkpoint"

    @property
    def log(self) -> str:
        return f"{self.state}/log"


def check_dataset_name(dataset: str) -> None:
    """Refuse names that would point the job at a whole storage root."""
    if not dataset or not dataset.strip() or "/" in dataset or dataset.strip() in {".", ".."}:
        raise ValueError(f"invalid dataset name {dataset!r}")


def _schema_files(spark: SparkSession, state: str) -> list[str]:
    """Names of the saved schemas, oldest first: ``schema.json``, ``schema.v000002.json``, ..."""
    names = list_children(spark, state, directories=False)
    return [n for n in names if n.startswith("schema.") and n.endswith("json")]


def kept_schema(spark: SparkSession, state: str) -> StructType | None:
    """The schema that a dataset's bronze rows have now, or None before the first ingest."""
    saved = _schema_files(spark, state)
    return StructType.fromJson(json.loads(read_text(spark, f"{state}/{saved[-1]}"))) if saved else None


def _save_schema(spark: SparkSession, state: str, schema: StructType) -> None:
    number = len(_schema_files(spark, state)) + 1
    name = "schema.json" if number == 1 else f"schema.v{number:06d}.json"
    write_text(spark, f"{state}/{name}", schema.json())


def tracked_schema(spark: SparkSession, paths: IngestPaths) -> StructType | None:
    """The kept schema, or the first landed file's schema (saved for next time).
    None when nothing has landed yet."""
    kept = kept_schema(spark, paths.state)
    if kept is None and (files := list_files_recursive(spark, paths.landing)):
        kept = spark.read.parquet(files[0]).schema
        _save_schema(spark, paths.state, kept)
    return kept


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _fitted(df: DataFrame, name: str, landed: DataType, kept: DataType) -> Column:
    """The column as ``kept`` type, NULL where a value doesn't fit."""
    value = _column(name)
    if isinstance(landed, StringType) and isinstance(kept, NumericType):
        # A cast alone would take texts such as "1e3", "2d" and "NaN" too.
        text = F.trim(value)
        return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast(kept))
    try:
        df.select(value.try_cast(kept))
    except AnalysisException:  # no value of this type ever fits
        return F.lit(None).cast(kept)
    converted = value.try_cast(kept)
    if isinstance(landed, NumericType) and isinstance(kept, NumericType):
        # A number that would lose digits doesn't fit either.
        return F.when(converted.cast(landed) == value, converted)
    return converted


def conform_to_schema(df: DataFrame, kept: StructType) -> DataFrame:
    """Columns of ``kept`` (converted where types differ, NULL where missing) plus
    ``_rescued_data``: JSON of the original text of values that did not convert and of
    columns ``kept`` lacks, by column name; NULL when there are none."""
    have = {f.name: f.dataType for f in df.schema.fields}
    columns, rescued = [], {n: _column(n) for n in have if n not in kept.names}
    for field in kept.fields:
        landed = have.get(field.name)
        if landed is None:
            column = F.lit(None).cast(field.dataType)
        elif landed == field.dataType:
            column = _column(field.name)
        else:
            column = _fitted(df, field.name, landed, field.dataType)
            rescued[field.name] = F.when(column.isNull(), _column(field.name))
        columns.append(column.alias(field.name))
    rescue = F.lit(None).cast("string")
    if rescued:
        entries = [part for name in sorted(rescued) for part in (F.lit(name), rescued[name].cast("string"))]
        found = F.map_filter(F.create_map(*entries), lambda name, text: text.isNotNull())
        rescue = F.when(F.size(found) > 0, F.to_json(found))
    return df.select(*columns, rescue.alias(RESCUE_COL))


def _read_by_schema(spark: SparkSession, files: list[str]) -> list[DataFrame]:
    """The rows of ``files``, in one DataFrame if their column types agree, otherwise in one
    for each schema. Executors read the footers."""
    reader = spark.read.option("recursiveFileLookup", "true")
    try:
        merged = spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").parquet(*files)
        return [merged]
    except Exception as error:
        if len(files) == 1 or "MERGE" not in str(error).upper():
            raise
    with ThreadPoolExecutor(_FOOTERS_AT_ONCE) as pool:
        schemas = list(pool.map(lambda file: spark.read.parquet(file).schema, files))
    groups: dict[str, tuple[StructType, list[str]]] = {}
    for schema, file in zip(schemas, files, strict=True):
        groups.setdefault(schema.json(), (schema, []))[1].append(file)
    return [reader.schema(schema).parquet(*group) for schema, group in groups.values()]


def _with_new_columns(kept: StructType, frames: list[DataFrame]) -> StructType:
    """``kept`` and the columns of ``frames`` that it lacks, with the type met first."""
    fields = {f.name: f for f in kept.fields}
    for frame in frames:
        for field in frame.schema.fields:
            fields.setdefault(field.name, StructField(field.name, field.dataType, True))
    return StructType(list(fields.values()))


def _batch_writer(spark: SparkSession, paths: IngestPaths, dataset: str, run_id: str, new_columns: bool):
    def write(batch: DataFrame, batch_id: int) -> None:
        files = sorted(r["path"] for r in batch.select("path").collect())
        if not files:
            return
        frames, kept = _read_by_schema(spark, files), tracked_schema(spark, paths)
        if new_columns and (wider := _with_new_columns(kept, frames)) != kept:
            _save_schema(spark, paths.state, wider)
            kept = wider
        rows = reduce(DataFrame.unionByName, [conform_to_schema(frame, kept) for frame in frames])
        out = f"{paths.bronze}/batch-{batch_id:09d}"
        rows = rows.withColumn(INGEST_BATCH_COL, F.lit(batch_id).cast("bigint"))
        rows.write.mode("overwrite").parquet(out)
        added = spark.read.schema(rows.schema).parquet(out).count()
        stats = spark.createDataFrame(
            [(dataset, run_id, batch_id, len(files), added)],
            "dataset string, run_id string, batch_id long, files long, rows_added long",
        )
        stats.coalesce(1).write.mode("overwrite").parquet(f"{paths.log}/batch={batch_id}")

    return write


def ingest_dataset(
    spark: SparkSession,
    dataset: str,
    landing_root: str,
    bronze_root: str,
    state_root: str,
    max_files_per_trigger: int = FILES_A_BATCH,
    new_columns: bool = False,
) -> IngestResult:
    """Copy files of ``dataset`` not ingested before from ``landing_root/dataset`` to
    ``bronze_root/dataset``, keeping state under ``state_root/dataset``. Waits for
    the run to finish and reports what it added. With ``new_columns``, columns that the
    kept schema lacks are added to it instead of being rescued."""
    paths = IngestPaths.for_dataset(dataset, landing_root, bronze_root, state_root)
    if tracked_schema(spark, paths) is None:
        return IngestResult(dataset, 0, 0, 0)
    stream = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        # By default, files a week older than the newest one are skipped, then forgotten.
        .option("maxFileAge", _ANY_AGE)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .load(paths.landing)
        .select("path")
    )
    run_id = uuid.uuid4().hex
    query = (
        stream.writeStream.queryName(f"ingest_{dataset}_{run_id[:8]}")
        .foreachBatch(_batch_writer(spark, paths, dataset, run_id, new_columns))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _run_totals(spark, paths, dataset, run_id)


def _run_totals(spark: SparkSession, paths: IngestPaths, dataset: str, run_id: str) -> IngestResult:
    if not path_exists(spark, paths.log):
        return IngestResult(dataset, 0, 0, 0)
    row = (
        spark.read.parquet(paths.log)
        .where(F.col("run_id") == run_id)
        .agg(F.count(F.lit(1)).alias("b"), F.sum("files").alias("f"), F.sum("rows_added").alias("r"))
        .first()
    )
    return IngestResult(dataset, int(row["f"] or 0), int(row["r"] or 0), int(row["b"] or 0))


def read_bronze(spark: SparkSession, bronze_root: str, state_root: str, dataset: str) -> DataFrame:
    """All ingested rows of a dataset in its kept schema, with the columns
    ``_rescued_data`` and ``ingest_batch``."""
    kept = kept_schema(spark, f"{state_root.rstrip('/')}/{dataset}")
    stored = StructType([*kept.fields, StructField(RESCUE_COL, StringType()), StructField(INGEST_BATCH_COL, LongType())])
    folder = f"{bronze_root.rstrip('/')}/{dataset}"
    return spark.read.schema(stored).option("recursiveFileLookup", "true").parquet(folder)
