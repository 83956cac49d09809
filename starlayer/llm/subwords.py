"""Counts of hashed character sequences, and bounded labelled samples of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.llm.batches import map_rows

_SLICE = 1 << 20


def sequence_counts(text: bytes, bits: int, lengths: tuple[int, ...]) -> np.ndarray:
    """How often the sequences of these ``lengths`` in bytes occur, hashed into
    ``2 ** bits`` buckets. Long texts are counted a slice at a time.
    """
    counts = np.zeros(1 << bits, np.int64)
    longest = max(lengths)
    for start in range(0, len(text), _SLICE):
        data = np.frombuffer(text[start : start + _SLICE + longest - 1], np.uint8).astype(np.uint32)
        hashes = data
        for length in range(2, longest + 1):
            hashes = hashes[:-1] * np.uint32(0x01000193) + data[length - 1 :]
            if length in lengths:
                # A sequence belongs to the slice that it starts in.
                mixed = hashes[:_SLICE] * np.uint32(0x9E3779B1)
                counts += np.bincount(mixed >> np.uint32(32 - bits), minlength=1 << bits)
    return counts


def labelled_sample(rows: DataFrame, label: str, key: Column, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, those with the smallest hashes of ``key``; never
    over ``per_label`` times the number of labels. Rows without a label don't count.
    """
    known = rows.where(F.col(label).isNotNull())
    counts = known.groupBy(label).count().collect()
    if not counts:
        return known
    chances = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, per_label / r[1]))])
    draw = F.pmod(F.xxhash64(key, F.lit(3)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return known.where(draw < F.element_at(chances, F.col(label))).orderBy(draw, key).limit(per_label * len(counts))


def collect_features(rows: DataFrame, label: str, features) -> tuple[np.ndarray, list]:
    """Features (an array of float32 for each text) and labels of a bounded sample,
    computed by the executors and gathered on the driver.
    """

    def describe(texts, labels):
        for text, known in zip(texts, labels, strict=True):
            found = features(text).astype(np.float32)
            places = np.flatnonzero(found).astype(np.uint32)
            yield len(found), places.tobytes(), found[places].tobytes(), known

    kind = rows.schema[label].dataType.simpleString()
    table: pa.Table = map_rows(
        rows.select(F.col("text").cast("binary").alias("text"), label),
        describe,
        f"size int, places binary, found binary, label {kind}",
    ).toArrow()
    out = np.zeros((table.num_rows, table.column("size")[0].as_py() if table.num_rows else 0), np.float32)
    for row, places, found in zip(out, table.column("places"), table.column("found"), strict=True):
        row[np.frombuffer(places.as_buffer(), np.uint32)] = np.frombuffer(found.as_buffer(), np.float32)
    return out, table.column("label").to_pylist()
