"""Token ids of documents in binary shard files.

A shard file holds one array with the ids of its documents, end to end, and two
Elias-Fano sequences: the documents' ids and where each document ends. Its layout is

    8 bytes  ``TOKSHARD``
    4 bytes  bytes a token (2 or 4), little-endian like all numbers here
    8 bytes  number of leading documents whose document id is NULL
    ...      document ids, then document ends, each as written by ``EliasFano``
    ...      the token ids, to the end of the file

Tasks write shards under names of their own, and the table ``manifest`` beside them
lists those of the tasks that counted, so a task that runs twice leaves no trace in what
is read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.llm.batches import arrow_schema, as_batch, columns_of, map_rows
from starlayer.llm.elias_fano import EliasFano
from starlayer.llm.encoder import TokenEncoder, shared_encoder

_MAGIC = b"TOKSHARD"
_HEAD = struct.Struct("<8sIq")
_MANIFEST = "part int, file_no int, file string, documents long, tokens long"


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int, shard_tokens: int = 8_000_000
) -> None:
    """Encode ``text`` of all ``documents`` and write shards of about ``shard_tokens``
    ids to ``folder``, in ascending order of ``doc_id`` (NULL first).

    Every document ends with ``end_id``; a NULL or empty text has no other id. Repeated
    document ids stay apart, ordered by text. ``folder`` must be shared by the cluster.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    fields = arrow_schema(_MANIFEST)

    def write(batches):
        encoder = shared_encoder(tokenizer_path)
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        part, files = TaskContext.get().partitionId(), 0
        ids, ends, tokens, size = [], [], [], 0
        for doc_ids, texts in columns_of(batches):
            for doc_id, text in zip(doc_ids, texts, strict=True):
                encoded = encoder.encode(text)
                size += len(encoded) + 1
                tokens += [encoded.tobytes(), np.array([end_id], encoder.dtype).tobytes()]
                ids.append(doc_id)
                ends.append(size)
                if size >= shard_tokens:
                    yield as_batch([(part, files, _write_shard(store, root, ids, ends, tokens, encoder), len(ids), size)], fields)
                    files += 1
                    ids, ends, tokens, size = [], [], [], 0
        if ids:
            yield as_batch([(part, files, _write_shard(store, root, ids, ends, tokens, encoder), len(ids), size)], fields)

    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")


def _write_shard(store, root: str, ids: list, ends: list, tokens: list, encoder: TokenEncoder) -> str:
    nulls = sum(i is None for i in ids)
    name = f"{uuid.uuid4().hex}.tokens"
    with store.open_output_stream(f"{root}/{name}") as out:
        out.write(_HEAD.pack(_MAGIC, encoder.dtype.itemsize, nulls))
        out.write(EliasFano.encode(ids[nulls:]).to_bytes())
        out.write(EliasFano.encode(ends).to_bytes())
        for part in tokens:
            out.write(part)
    return name


class TokenShard:
    """A shard file in memory; ``tokens(i)`` gives the ids of its document ``i``."""

    def __init__(self, data: bytes):
        magic, width, self.nulls = _HEAD.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        self.ids, at = EliasFano.from_buffer(data, _HEAD.size)
        self.ends, at = EliasFano.from_buffer(data, at)
        self.all = np.frombuffer(data, f"<u{width}", offset=at)

    def __len__(self) -> int:
        return len(self.ends)

    def doc_id(self, i: int) -> int | None:
        return None if i < self.nulls else self.ids[i - self.nulls]

    def tokens(self, i: int) -> np.ndarray:
        return self.all[self.ends[i - 1] if i else 0 : self.ends[i]]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Document id, start in this shard and ids of every document."""
        start = 0
        for doc_id, end in zip([None] * self.nulls + self.ids.values().tolist(), self.ends.values().tolist(), strict=True):
            yield doc_id, start, self.all[start:end]
            start = end


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document in the shards of ``folder``: ``doc_id``, ``start`` (the number of
    ids of all documents before it), ``n_tokens`` and ``ids_crc32``, the checksum of its
    ids as little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("part", "file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))

    def read(names, starts):
        store, root = _store(folder)
        for name, first in zip(names, starts, strict=True):
            with store.open_input_file(f"{root}/{name}") as source:
                shard = TokenShard(source.read())
            for doc_id, start, ids in shard.documents():
                yield doc_id, first + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())

    spread = files.repartition(spark.sparkContext.defaultParallelism * 4, "file")
    return map_rows(spread, read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
