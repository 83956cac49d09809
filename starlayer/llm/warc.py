"""Captured web pages in WARC archives with one index in global order.

``write_archives`` writes a record for each page. Of pages with the same content only one is
stored; the others are written as revisits that refer to it. Each task writes its pages in
the order of their address and time, so what it notes about them is a sorted run of the index.
The runs are cut at the same keys everywhere, and the pieces of one range of keys are merged
by a loser tree. The merged index lists the captures of every address in order of time, hosts
of one domain side by side, and says where in which archive each record stands.

Below the given folder, ``*.warc.gz`` are the archives (each record compressed on its own),
``runs`` holds the pieces of the runs, and ``index`` the merged index. ``runs`` names only
what counted tasks wrote, so an archive that a lost task left behind is never read.
"""

from __future__ import annotations

import hashlib
import io
import random
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.batches import arrow_schema, as_batch, columns_of

#: Shorter contents are always stored in full.
LEAST_SHARED_BYTES = 100
#: Captures of one range of the index, which one task merges, and the most ranges.
RANGE_CAPTURES, MOST_RANGES = 50_000, 20_000

_ENTRY = "url_key string, captured string, page_id long, archive string, offset long, length long"
_RUN = f"key_range int, captures array<struct<{_ENTRY.replace(' string', ': string').replace(' long', ': long')}>>"
_INDEX = f"key_range int, position int, {_ENTRY}"
_CAPTURE = (
    "page_id long, url string, captured string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary"
)
_SAFE = "".join(map(chr, range(0x21, 0x7F)))


def url_key(url: Column) -> Column:
    """An address with its host back to front, ``com,example,www)/path?query``, so that hosts of
    a domain sort together. The fragment is dropped; what isn't an address stays as it is."""
    start = "^[A-Za-z][A-Za-z0-9+.-]*://"
    host = F.lower(F.regexp_extract(url, start + r"(?:[^/?#@]*@)?([^/:?#]*)", 1))
    path = F.regexp_replace(F.regexp_extract(url, start + "[^/?#]*([^#]*)", 1), "^(?!/)", "/")
    return F.coalesce(F.when(host != "", F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)).otherwise(url), F.lit(""))


def write_archives(pages: DataFrame, folder: str, captured_at: Column | None = None, archive_bytes: int = 1 << 28) -> None:
    """Write ``page_id``, ``url`` and ``html`` of all ``pages`` to archives below ``folder``, which
    must be shared by the cluster. ``captured_at`` is when a page was taken (default: now).

    Of pages with the same content of at least ``LEAST_SHARED_BYTES``, the one with the smallest
    ``page_id`` is stored in full; if that row repeats, one of its copies is. A page without
    ``page_id`` is stored in full and never referred to. NULL ``html`` is empty.
    """
    time = F.coalesce(captured_at if captured_at is not None else F.lit(None).cast("timestamp"), F.current_timestamp())
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
        F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured"),
        url_key(F.col("url")).alias("url_key"),
    ).withColumn("digest", F.sha2("payload", 256))
    number = pages.count()
    spread = _with_originals(rows, number)
    order = ["url_key", "captured", "page_id"]
    write = _archive_writer(folder, archive_bytes, _range_starts(rows, number))
    spread.sortWithinPartitions(*order).mapInArrow(write, _RUN).write.parquet(f"{folder}/runs")
    runs = pages.sparkSession.read.schema(_RUN).parquet(f"{folder}/runs")
    runs.groupBy("key_range").applyInArrow(_merge_range, _INDEX).write.parquet(f"{folder}/index")


def _with_originals(rows: DataFrame, number: int) -> DataFrame:
    """Adds ``original``, the page that holds the same content in full, where there is one.

    Contents of more than a thousandth of all pages, of which there are less than a thousand, are
    looked up by broadcast, and their pages are spread by id; all others meet by content.
    """
    shared = rows.where((F.length("payload") >= LEAST_SHARED_BYTES) & F.col("page_id").isNotNull())
    originals = shared.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1")
    frequent = originals.where(F.col("copies") > number / 1000).select("digest", F.col("original").alias("frequent"))
    others = originals.where(F.col("copies") <= number / 1000).select(F.col("digest").alias("meet"), "original")
    alone = F.col("frequent").isNotNull() | F.col("page_id").isNull() | (F.length("payload") < LEAST_SHARED_BYTES)
    spread = F.xxhash64(F.coalesce("page_id", F.xxhash64("url"))).cast("string")
    found = rows.join(F.broadcast(frequent), "digest", "left").withColumn("meet", F.when(alone, spread).otherwise(F.col("digest")))
    # Dealt out by hand, as copies of the original's own row must stay in one task.
    found = found.repartition("meet").join(others, "meet", "left")
    original = F.when(F.col("page_id").isNotNull() & (F.length("payload") >= LEAST_SHARED_BYTES), F.coalesce("frequent", "original"))
    return found.select("page_id", "url", "payload", "captured", "url_key", "digest", original.alias("original"))


def _range_starts(rows: DataFrame, number: int) -> list[tuple]:
    """Keys at which the index is cut, taken from a sample; at most ``MOST_RANGES``.

    The last part of a key is random, so that captures with one key can be cut, too.
    """
    ranges = min(number // RANGE_CAPTURES + 1, MOST_RANGES)
    if ranges == 1:
        return []
    key = [F.substring("url_key", 1, 500).alias("url_key"), "captured", F.coalesce("page_id", F.lit(-1 << 63)).alias("page_id"), F.rand(7).alias("run")]
    sample = rows.sample(min(1.0, 200 * ranges / number), seed=7).select(*key)
    cut = sample.repartitionByRange(ranges, "url_key", "captured", "page_id", "run")
    starts = cut.groupBy(F.spark_partition_id()).agg(F.min(F.struct("url_key", "captured", "page_id", "run")).alias("start"))
    return sorted(tuple(row.start) for row in starts.collect())[1:]


def _archive_writer(folder: str, archive_bytes: int, starts: list[tuple]):
    fields = arrow_schema(_RUN)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        run, stored, archive, piece, current = random.random(), set(), None, [], None
        for columns in columns_of(batches):
            for page_id, url, payload, captured, key, digest, original in zip(*columns, strict=True):
                first = original is None or (original == page_id and digest not in stored)
                if first and original is not None:
                    stored.add(digest)
                if archive is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    archive, offset = store.open_output_stream(f"{root}/{name}", compression=None), 0
                record = warc_record(page_id, url, payload, captured, digest, None if first else original, unique=original is None or not first)
                archive.write(record)
                key_range = bisect_right(starts, (key, captured, -1 << 63 if page_id is None else page_id, run))
                if piece and (key_range != current or len(piece) >= RANGE_CAPTURES):
                    yield as_batch([(current, piece)], fields)
                    piece = []
                current = key_range
                entry = {"url_key": key, "captured": captured, "page_id": page_id, "archive": name, "offset": offset, "length": len(record)}
                piece.append(entry)
                offset += len(record)
                if offset >= archive_bytes:
                    archive.close()
                    archive = None
        if archive is not None:
            archive.close()
        if piece:
            yield as_batch([(current, piece)], fields)

    return write


def warc_record(
    page_id: int | None, url: str | None, payload: bytes, captured: str, digest: str, original: int | None, unique: bool
) -> bytes:
    """A compressed record: a response, or a revisit of the page ``original``.

    Its id names the page and the content; with ``unique``, also a random number. Characters that
    may not stand in an address are escaped. A page without an address has no target.
    """
    name = f"urn:x-page:{'' if page_id is None else page_id}:{digest}"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <{name}{':' + uuid.uuid4().hex if unique else ''}>",
        f"WARC-Date: {captured}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=_SAFE)}")
    if original is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:x-page:{original}:{digest}>")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if original is None else b""
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def merge_runs(runs: Iterable[Iterable], key) -> Iterator:
    """The items of all sorted ``runs`` in the order of ``key``, by a tree of losers.

    Each inner node keeps the run that lost there, so that after an item is taken, its run meets
    only the losers on its own way to the top.
    """
    runs = [iter(run) for run in runs]
    count, done = len(runs), (1,)
    heads, keys = [None] * count, [done] * count

    def advance(run: int) -> None:
        for head in runs[run]:
            heads[run], keys[run] = head, (0, *key(head))
            return
        keys[run] = done

    losers = [None] * count
    top = None
    for run in range(count):
        advance(run)
    for run in range(count):
        node = run + count >> 1
        while node and losers[node] is not None:
            if keys[losers[node]] < keys[run]:
                losers[node], run = run, losers[node]
            node >>= 1
        if node:
            losers[node] = run
        else:
            top = run
    while count and keys[top] != done:
        yield heads[top]
        advance(top)
        node = top + count >> 1
        while node:
            if keys[losers[node]] < keys[top]:
                losers[node], top = top, losers[node]
            node >>= 1


def _merge_range(pieces: pa.Table) -> pa.Table:
    order = lambda entry: (entry["url_key"], entry["captured"], entry["page_id"] is not None, entry["page_id"] or 0)
    merged = list(merge_runs(pieces.column("captures").to_pylist(), order))
    fields = pieces.schema.field("captures").type.value_type
    columns = {field.name: pa.array([entry[field.name] for entry in merged], field.type) for field in fields}
    places = {"key_range": pa.array([pieces.column("key_range")[0].as_py()] * len(merged), pa.int32()), "position": pa.array(range(len(merged)), pa.int32())}
    return pa.table(places | columns)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """The merged index; ordered by ``key_range`` and ``position``, it lists the captures by
    address key, time and page."""
    return spark.read.schema(_INDEX).parquet(f"{folder}/index")


def read_captures(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that the rows of ``index`` (some or all of ``capture_index``) point to.

    ``payload`` is the page's content, NULL for revisits and without ``payloads``. A content that
    doesn't have the digest in its record's head raises an error.
    """
    fields = arrow_schema(_CAPTURE)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, root), name, source = _store(folder), None, None
        for columns in columns_of(batches):
            found = []
            for archive, offset, length in zip(*columns, strict=True):
                if archive != name:
                    name, source = archive, io.BufferedReader(store.open_input_file(f"{root}/{archive}"), 1 << 20)
                source.seek(offset)
                *about, payload = parse_record(source.read(length))
                found.append((*about, payload if payloads else None))
            yield as_batch(found, fields)

    places = index.select("archive", "offset", "length").repartition("archive").sortWithinPartitions("archive", "offset")
    return places.mapInArrow(read, _CAPTURE)


def parse_record(record: bytes) -> tuple:
    """Page, address, time, type, page referred to, size, digest and content of a record."""
    head, _, block = zlib.decompress(record, 31).partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(named["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b": ")[2])
    digest = named["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = named["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {named['WARC-Record-ID']}")
    page = lambda name: int(number) if (number := named[name].split(":")[2]) else None
    return (
        page("WARC-Record-ID"), named.get("WARC-Target-URI"), named["WARC-Date"], named["WARC-Type"],
        page("WARC-Refers-To") if revisit else None, size, digest, None if revisit else payload,
    )


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
