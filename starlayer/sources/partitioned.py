"""Tables divided by one column, whose merges leave the files of untouched parts alone.

All rows with one value of the column form a part. A write puts only the parts it changes into
a new folder and then commits a new version: a small file that names the folder of every part.
The parts that didn't change keep the folders they had. So a write that fails leaves the
previous version whole, and readers of a version never see half of the next one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlayer.operators.materialize import stable
from starlayer.sources.tables import list_children, quote_name, read_text, write_text

_PART = "__sl_part"
_NO_VALUE = "none"


@dataclass(frozen=True)
class PartitionedTable:
    """A table below ``root``, divided by ``column``, a number or a date.

    It should have few values, such as years or months, as every version lists all parts. Rows
    without a value form a part, too.
    """

    root: str
    column: str
    # Rows near each other by these columns share files.
    near: tuple[str, ...] = ()

    def current_path(self, spark: SparkSession) -> str | None:
        """The file of the newest version, or None."""
        versions = self.versions(spark)
        return versions[-1] if versions else None

    def versions(self, spark: SparkSession) -> list[str]:
        """The files of all versions, oldest first."""
        names = list_children(spark, f"{self.root}/versions", directories=False)
        return [f"{self.root}/versions/{name}" for name in names if name.startswith("v")]

    def exists(self, spark: SparkSession) -> bool:
        return self.current_path(spark) is not None

    def source_mark(self, spark: SparkSession) -> str | None:
        """The inputs that the current version was built from, if recorded."""
        return self._version(spark, self.current_path(spark)).get("source_mark")

    def read(self, spark: SparkSession, version: str | None = None) -> DataFrame | None:
        """All rows of the newest version, or of the one that ``current_path`` once gave."""
        found = self._version(spark, version or self.current_path(spark))
        return self._read_parts(spark, found, found["parts"]) if found else None

    def _version(self, spark: SparkSession, path: str | None) -> dict:
        return json.loads(read_text(spark, path)) if path else {}

    def _read_parts(self, spark: SparkSession, version: dict, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version["schema"])
        if not parts:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*[version["parts"][part] for part in parts])

    def _part(self) -> Column:
        return F.coalesce(F.col(self.column).cast("string"), F.lit(_NO_VALUE))

    def write(self, spark: SparkSession, rows: DataFrame, source_mark: str | None = None) -> str:
        """Replace the whole table and return the new version."""
        return self._commit(spark, rows.schema, self._store(spark, rows), source_mark)

    def merge(self, spark: SparkSession, source: DataFrame, key_cols: Sequence[str], source_mark: str | None = None) -> str:
        """Update the rows whose key is in ``source``, insert the rest of ``source``, and return
        the new version.

        Keys are unique on both sides and not NULL. Only rows that differ from the stored ones
        count, NULL equal to NULL. Parts that lose, gain or change no row keep their files.
        """
        version = self._version(spark, self.current_path(spark))
        if not version:
            return self.write(spark, source, source_mark)
        columns, keys = StructType.fromJson(version["schema"]).names, list(key_cols)
        stored = self._read_parts(spark, version, version["parts"])
        before = stored.select(*keys, self._part().alias("__sl_before"), F.struct(*columns).alias("__sl_row"))
        found = source.select(*columns).join(before, keys, "left")
        # Read twice: for the parts it touches and for the rows to write.
        changes = stable(found.where(~F.struct(*columns).eqNullSafe(F.col("__sl_row"))).drop("__sl_row"))
        touched = changes.select(F.explode(F.array(self._part(), "__sl_before")).alias("part")).where("part IS NOT NULL").distinct()
        parts = sorted(row.part for row in touched.collect())
        replaced = self._read_parts(spark, version, [part for part in parts if part in version["parts"]])
        kept = replaced.join(changes.select(*keys), keys, "left_anti")
        written = self._store(spark, kept.unionByName(changes.select(*columns))) if parts else {}
        folders = {part: folder for part, folder in version["parts"].items() if part not in parts}
        return self._commit(spark, stored.schema, folders | written, source_mark)

    def _store(self, spark: SparkSession, rows: DataFrame) -> dict[str, str]:
        """Write ``rows`` and return the folder of each part. Tasks take ranges of rows, so a
        part with very many rows is written by several."""
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        spread = rows.withColumn(_PART, self._part()).repartitionByRange(_PART, *self.near)
        spread.write.partitionBy(_PART).parquet(folder)
        return {name.removeprefix(f"{_PART}="): f"{folder}/{name}" for name in list_children(spark, folder)}

    def _commit(self, spark: SparkSession, schema: StructType, parts: dict[str, str], source_mark: str | None) -> str:
        current = self.current_path(spark)
        number = int(current.rpartition("/v")[2].removesuffix(".json")) + 1 if current else 1
        path = f"{self.root}/versions/v{number:06d}.json"
        write_text(spark, path, json.dumps({"source_mark": source_mark, "schema": schema.jsonValue(), "parts": parts}))
        return path

    def register(self, spark: SparkSession, name: str) -> None:
        """Let ``name`` show the newest version. It is a view, which is replaced in one step."""
        version = self._version(spark, self.current_path(spark))
        if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
            spark.sql(f"DROP TABLE {quote_name(name)}")
        columns = ", ".join(f"`{name}`" for name in StructType.fromJson(version["schema"]).names)
        parts = [f"SELECT {columns} FROM parquet.`{folder}`" for folder in version["parts"].values()]
        if not parts:
            raise ValueError(f"{name} would show a table without rows")
        spark.sql(f"CREATE OR REPLACE VIEW {quote_name(name)} AS {' UNION ALL '.join(parts)}")

    def changed_rows(self, spark: SparkSession, before: str | None, after: str, key_cols: Sequence[str]) -> DataFrame:
        """The rows of version ``after`` that ``before`` lacks or has with other values, with
        ``change_type``: ``insert`` if the key is new, else ``update``.

        Only parts that were written between the two versions are read. NULL equals NULL.
        Without ``before`` all rows are inserts.
        """
        new, keys = self._version(spark, after), list(key_cols)
        old = self._version(spark, before) or {"schema": new["schema"], "parts": {}}
        written = [part for part in new["parts"] if new["parts"][part] != old["parts"].get(part)]
        replaced = [part for part in old["parts"] if old["parts"][part] != new["parts"].get(part)]
        rows = self._read_parts(spark, new, written)
        previous = self._read_parts(spark, old, replaced)
        row = F.struct(*rows.columns)
        both = rows.join(previous.select(*keys, row.alias("__sl_row")), keys, "left")
        kind = F.when(F.col("__sl_row").isNull(), "insert").otherwise("update")
        return both.where(~row.eqNullSafe(F.col("__sl_row"))).select(kind.alias("change_type"), *rows.columns)

    def files_by_part(self, spark: SparkSession, version: str) -> DataFrame:
        """``part`` and ``file`` for every data file with rows of a version."""
        rows = self.read(spark, version)
        return rows.select(F.col(self.column).alias("part"), F.input_file_name().alias("file")).distinct()
