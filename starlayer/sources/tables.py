"""Tables stored as Parquet snapshots and registered in the session catalog.

Parquet has no transaction log, and overwriting a path from a plan that reads it
destroys the data being read. A snapshot table therefore never overwrites: each
write goes to a new numbered folder (``v000001``, ``v000002``, ...) and becomes the
current version only once Spark has committed it (its ``_SUCCESS`` marker exists).
A failed or interrupted write leaves the previous version current and readable.
The catalog entry is re-pointed to the new folder after each write.

File-system calls go through Hadoop's ``FileSystem`` API so the same code works on
HDFS, object stores and local disks. Old versions are kept; removing them is left to
the operator's retention policy.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d{6,})$")


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str, directories: bool = True) -> list[str]:
    """Names of the direct children of ``path`` (folders or files), sorted."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        str(s.getPath().getName()) for s in fs.listStatus(p) if bool(s.isDirectory()) == directories
    )


def list_committed(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` whose write Spark has completed, sorted."""
    return [n for n in list_children(spark, path) if path_exists(spark, f"{path}/{n}/_SUCCESS")]


def list_files_recursive(spark: SparkSession, path: str, suffix: str = ".parquet") -> list[str]:
    """Full paths of all files under ``path`` ending with ``suffix``, oldest first."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        status = it.next()
        name = str(status.getPath().toString())
        if name.endswith(suffix) and not name.rsplit("/", 1)[-1].startswith(("_", ".")):
            out.append((int(status.getModificationTime()), name))
    return [name for _, name in sorted(out)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new text file, which appears whole or not at all."""
    fs, p = _jvm_path(spark, path)
    _, part = _jvm_path(spark, f"{path.rpartition('/')[0]}/_part-{uuid.uuid4().hex}")
    out = fs.create(part, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(part, p):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _jvm_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


@dataclass(frozen=True)
class SnapshotTable:
    """A table whose every write is a new, complete Parquet snapshot under ``root``."""

    root: str

    def _versions(self, spark: SparkSession) -> list[int]:
        return sorted(int(m.group(1)) for m in (_VERSION.match(n) for n in list_children(spark, self.root)) if m)

    def current_path(self, spark: SparkSession) -> str | None:
        """Folder of the newest committed snapshot, or None."""
        for version in reversed(self._versions(spark)):
            path = f"{self.root}/v{version:06d}"
            if path_exists(spark, f"{path}/_SUCCESS"):
                return path
        return None

    def exists(self, spark: SparkSession) -> bool:
        return self.current_path(spark) is not None

    def read(self, spark: SparkSession) -> DataFrame | None:
        path = self.current_path(spark)
        return spark.read.parquet(path) if path else None

    def write(
        self,
        spark: SparkSession,
        df: DataFrame,
        partition_by: list[str] | None = None,
        source_mark: str | None = None,
    ) -> str:
        """Store ``df`` as the next snapshot and return its folder.

        ``source_mark`` records which inputs the snapshot was built from, so a later
        run can tell that nothing changed (see ``source_mark``)."""
        versions = self._versions(spark)
        path = f"{self.root}/v{(versions[-1] + 1 if versions else 1):06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if source_mark is not None:
            write_text(spark, f"{path}/_source_mark", source_mark)
        return path

    def source_mark(self, spark: SparkSession) -> str | None:
        """The inputs the current snapshot was built from, if recorded."""
        path = self.current_path(spark)
        if path is None or not path_exists(spark, f"{path}/_source_mark"):
            return None
        return read_text(spark, f"{path}/_source_mark")


def quote_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_schemas(spark: SparkSession, *schemas: str) -> None:
    """Create each schema (database) unless it exists."""
    for schema in schemas:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_name(schema)}")


def add_missing_columns(spark: SparkSession, name: str, schema: StructType) -> None:
    """Extend catalog table ``name`` by the columns of ``schema`` that it lacks."""
    known = set(spark.table(name).columns)
    for field in schema.fields:
        if field.name not in known:
            spark.sql(f"ALTER TABLE {quote_name(name)} ADD COLUMNS (`{field.name}` {field.dataType.simpleString()})")


def register_table(
    spark: SparkSession, name: str, location: str, repoint: bool = True, recursive: bool = False
) -> None:
    """Expose Parquet data at ``location`` as catalog table ``name``.

    A missing table is created over the location. An existing one is left untouched
    unless ``repoint`` is set: then it is moved to ``location`` (re-created when the
    stored schema no longer matches the data, since moving keeps the old columns).
    ``recursive`` reads files in sub-folders too (tables appended folder by folder).
    """
    q = quote_name(name)
    options = " OPTIONS (recursiveFileLookup 'true')" if recursive else ""
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {q} USING parquet{options} LOCATION '{location}'")
        return
    if not repoint:
        return
    current = spark.sql(f"DESCRIBE FORMATTED {q}").where("col_name = 'Location'").collect()
    if current and current[0]["data_type"].rstrip("/") == location.rstrip("/"):
        spark.catalog.refreshTable(name)
        return
    stored = spark.table(name).schema
    fresh = spark.read.parquet(location).schema
    if stored == fresh:
        spark.sql(f"ALTER TABLE {q} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE {q}")
        spark.sql(f"CREATE TABLE {q} USING parquet LOCATION '{location}'")
