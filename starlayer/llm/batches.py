"""Running a function over the Arrow batches of a DataFrame's partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows handed to a function at a time, so that its working memory stays small.
ROWS_AT_ONCE = 512


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a schema in DDL; needs the session, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(schema))


def columns_of(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    """The columns of all batches as Python lists, a few rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield [c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns]


def as_batch(rows: list[tuple], fields: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    arrays = [pa.array(list(c), f.type) for c, f in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=fields)


def map_rows(df: DataFrame, function: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``function`` to the columns of ``df``, given as lists of up to
    ``ROWS_AT_ONCE`` values; it yields output rows as tuples of ``schema``.
    """
    fields = arrow_schema(schema)

    def run(batches):
        for columns in columns_of(batches):
            yield as_batch(list(function(*columns)), fields)

    return df.mapInArrow(run, schema)


def add_columns(
    documents: DataFrame, inputs: dict[str, Column], function: Callable[..., Iterator[tuple]], schema: str, carry: Iterable[str]
) -> DataFrame:
    """The ``carry`` columns of ``documents`` and new ones by ``schema``, for which
    ``function`` yields one tuple a row from lists of the ``inputs``. A new column takes the
    place of a carried one of its name.
    """
    new = StructType.fromDDL(schema)
    carried = [c for c in dict.fromkeys(carry) if c not in new.names]
    fields, kept = to_arrow_schema(new), len(carried)
    rows = documents.select(*carried, *[c.alias(f"input {name}") for name, c in inputs.items()])

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                found = as_batch(list(function(*[c.to_pylist() for c in part.columns[kept:]])), fields)
                yield pa.RecordBatch.from_arrays(part.columns[:kept] + found.columns, names=carried + fields.names)

    return rows.mapInArrow(run, StructType([documents.schema[c] for c in carried] + new.fields))
