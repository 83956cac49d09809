"""Which tokens of two tokenizers cover the same stretch of text.

A byte-level BPE tokenizer (A) and a sentencepiece model (B) cut the same bytes into tokens.
Where tokens of both end at one byte, the text falls into groups; most groups hold one token
of each. The alignment therefore walks along a diagonal: as long as token ``i`` of A and
token ``i + shift`` of B end alike, blocks of end positions are compared whole, each twice as
long as the last. At the first difference, the uneven group is walked token by token, and the
shift changes by what one side has more.

``align_tokenizers`` also counts the links of the whole corpus: two tokens are linked where
their bytes overlap, and a pair of ids counts as often as it is linked anywhere.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.config import new_work_dir
from starlayer.llm.batches import arrow_schema, as_batch, columns_of, map_rows

_ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "block long, links binary, pairs binary, pair_counts binary"
)
_COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def diagonal_runs(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """Rows ``i``, ``j``, ``n``, ``starts``: tokens ``i``, ``i + 1``, ... of A overlap tokens
    ``j``, ``j + 1``, ... of B, ``n`` each. ``starts`` is 1 where a group starts at ``i`` and ``j``.

    Both arrays hold rising end positions and have the same last one.
    """
    # Two different last values stop every comparison at the end of the text.
    a = np.append(ends_a, -1).astype("<i8").tobytes()
    b = np.append(ends_b, -2).astype("<i8").tobytes()
    end_a, end_b = memoryview(a).cast("q"), memoryview(b).cast("q")
    i, j, runs = 0, 0, []
    while i < len(ends_a):
        first, step = i, 8
        at, shift = i * 8, (j - i) * 8
        while a[at : at + step] == b[at + shift : at + shift + step]:
            at += step
            step *= 2
        while step > 8:
            step //= 2
            if a[at : at + step] == b[at + shift : at + shift + step]:
                at += step
        i = at // 8
        if i > first:
            runs += first, j, i - first, 1
            j += i - first
        if i == len(ends_a):
            break
        x, y, starts = end_a[i], end_b[j], 1
        while x != y:
            runs += i, j, 1, starts
            starts = 0
            if x < y:
                i += 1
                x = end_a[i]
            else:
                j += 1
                y = end_b[j]
        runs += i, j, 1, starts
        i += 1
        j += 1
    return np.array(runs, np.int64).reshape(-1, 4)


@dataclass
class Alignment:
    """The tokens of one text and what overlaps; empty where the tokenizers lose bytes."""

    a: np.ndarray
    b: np.ndarray
    runs: np.ndarray

    @cached_property
    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``a`` and in ``b`` of all overlapping tokens, in text order."""
        i, j, n, _ = self.runs.T
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(i, n) + within, np.repeat(j, n) + within

    @cached_property
    def group_starts(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``a`` and in ``b`` at which the groups start."""
        first = np.ones(len(self.links[0]), bool)
        single = self.runs[:, 2] == 1
        offsets = np.cumsum(self.runs[:, 2]) - self.runs[:, 2]
        first[offsets[single]] = self.runs[single, 3] == 1
        return self.links[0][first], self.links[1][first]

    def groups(self) -> Iterator[tuple[list[int], list[int]]]:
        """The token ids of both sides in each group."""
        starts_a, starts_b = (s.tolist() for s in self.group_starts)
        a, b = self.a.tolist(), self.b.tolist()
        for i, j, k, m in zip(starts_a, starts_b, starts_a[1:] + [len(a)], starts_b[1:] + [len(b)]):
            yield a[i:k], b[j:m]

    def written(self) -> bytes:
        """All groups as text: ``a1,a2|b1;a3|b2,b3``."""
        starts_a, starts_b = self.group_starts
        if not len(starts_a):
            return b""
        ids = np.empty(len(self.a) + len(self.b), np.int32)
        marks = np.full(len(ids), ord(","), np.uint8)
        sizes_a, sizes_b = np.diff(starts_a, append=len(self.a)), np.diff(starts_b, append=len(self.b))
        # A token stands behind the other side's tokens of all earlier groups; one of B also
        # behind those of its own group.
        ids[np.arange(len(self.a)) + np.repeat(starts_b, sizes_a)] = self.a
        ids[np.arange(len(self.b)) + np.repeat(starts_a + sizes_a, sizes_b)] = self.b
        marks[starts_b + starts_a + sizes_a - 1] = ord("|")
        marks[starts_b + starts_a + sizes_a + sizes_b - 1] = ord(";")
        codes = _decimals(1 << int(ids.max()).bit_length())[ids] | marks.astype("<u8") << np.uint64(56)
        characters = codes.view(np.uint8)
        return characters[characters > 0][:-1].tobytes()


@cache
def _decimals(count: int) -> np.ndarray:
    """The ASCII digits of all numbers below ``count``, each in the first bytes of a 64-bit integer."""
    return np.array([str(n) for n in range(count)], "S8").view("<u8")


class TokenAligner:
    """Encodes texts with both tokenizers, each with a blank in front, and aligns the tokens.

    Neither tokenizer joins bytes across the blank or line break before a word, so each
    distinct word is encoded once, up to ``most`` remembered words. Texts with runs of white
    space, and words whose bytes a tokenizer changes, are encoded whole.
    """

    def __init__(self, byte_bpe: str, piece_model: str, most: int = 400_000):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.bpe = Tokenizer.from_file(byte_bpe)
        self.bpe.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_file=piece_model)
        plain = _byte_characters()
        self.bytes_a = [
            bytes(map(plain.__getitem__, token)) if all(c in plain for c in token) else token.encode()
            for token in map(self.bpe.id_to_token, range(self.bpe.get_vocab_size()))
        ]
        size = self.pieces.get_piece_size()
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.pieces.id_to_piece, range(size)))
        ]
        self.length_a, self.length_b = (np.array(list(map(len, table)), np.int64) for table in (self.bytes_a, self.bytes_b))
        self.most, self.known_a, self.known_b = most, {}, {}

    def align(self, texts: list[str | None]) -> Iterator[Alignment]:
        """One alignment for each text; it is empty if the text is, or if the joined tokens
        of one side aren't the text's bytes after a blank.
        """
        split = [_words(text) for text in texts]
        self._learn(set().union(*filter(None, split)))
        for text, words in zip(texts, split, strict=True):
            try:
                a = b"".join(map(self.known_a.__getitem__, words))
                b = b"".join(map(self.known_b.__getitem__, words))
            except TypeError:
                a, b = self._whole(text)
            a, b = np.frombuffer(a, np.int32), np.frombuffer(b, np.int32)
            yield Alignment(a, b, diagonal_runs(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])))

    def _whole(self, text: str | None) -> tuple[bytes, bytes]:
        if text:
            a, b = self.bpe.encode(" " + text, add_special_tokens=False).ids, self.pieces.encode(text)
            if self._lossless(a, b, " " + text):
                return _packed(a), _packed(b)
        return b"", b""

    def _lossless(self, a: Iterable[int], b: Iterable[int], text: str) -> bool:
        joined = b"".join(map(self.bytes_a.__getitem__, a))
        return joined == b"".join(map(self.bytes_b.__getitem__, b)) == text.encode()

    def _learn(self, words: set[str]) -> None:
        if len(self.known_a) + len(words) > self.most:
            self.known_a.clear()
            self.known_b.clear()
        new = [word for word in words if word not in self.known_a]
        with_gap = [word if word[0] == "\n" else " " + word for word in new]
        a = [found.ids for found in self.bpe.encode_batch_fast(with_gap, add_special_tokens=False)]
        # The model puts a blank before a line break, which isn't in the text.
        b = [ids[1:] if word[0] == "\n" else ids for word, ids in zip(new, self.pieces.encode(new, num_threads=1), strict=True)]
        good = self._lossless(chain.from_iterable(a), chain.from_iterable(b), "".join(with_gap))
        for word, text, *ids in zip(new, with_gap, a, b, strict=True):
            kept = good or self._lossless(*ids, text)
            self.known_a[word], self.known_b[word] = map(_packed, ids) if kept else (None, None)


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _words(text: str | None) -> list[str] | None:
    """The words of a text, each with the line break before it, or None if white space comes in
    runs or stands at an end."""
    words = text.replace("\n", " \n").split(" ") if text else None
    return None if not words or "" in words or "\n" in words else words


def _byte_characters() -> dict[str, int]:
    """The characters that byte-level tokenizers write for each byte: visible Latin-1
    characters stand for themselves, the other bytes for those from U+0100 on in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(hidden)}


_ALIGNERS: dict[tuple[str, str], TokenAligner] = {}


def shared_aligner(byte_bpe: str, piece_model: str) -> TokenAligner:
    """This process's aligner, with the words that earlier tasks met."""
    if (byte_bpe, piece_model) not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[byte_bpe, piece_model] = TokenAligner(byte_bpe, piece_model)
    return _ALIGNERS[byte_bpe, piece_model]


def token_groups(documents: DataFrame, byte_bpe: str, piece_model: str) -> DataFrame:
    """``doc_id``, ``groups``: for every document the ids of both tokenizers in each group.

    A NULL or empty text, and one whose bytes a tokenizer changes, has no groups.
    """

    def groups(ids, texts):
        for doc_id, found in zip(ids, shared_aligner(byte_bpe, piece_model).align(texts), strict=True):
            yield doc_id, [{"a": a, "b": b} for a, b in found.groups()]

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_rows(rows, groups, "doc_id long, groups array<struct<a: array<int>, b: array<int>>>")


def align_tokenizers(documents: DataFrame, byte_bpe: str, piece_model: str, links_at_once: int = 4_000_000) -> DataFrame:
    """For every row of ``documents`` its numbers of tokens, groups and links, and how common
    its links are in the whole table.

    ``n_best`` counts the links whose pair of ids is as frequent as any with the same id of
    B; ``count_sum`` adds up the frequencies of all links. ``groups_sha256`` is the digest of
    ``Alignment.written``. Texts without groups (see ``token_groups``) have zeros and ''.
    Repeated rows and rows without ``doc_id`` count like others.

    Documents are handled in blocks of some ``links_at_once`` links. A block sends each of its
    different pairs once, with a count, and gets the totals back, so a pair that is linked in
    every document costs no more than one row a block.
    """
    stored = new_work_dir(documents.sparkSession, "token-alignment")
    _align(documents, byte_bpe, piece_model, links_at_once).write.parquet(stored)
    aligned = documents.sparkSession.read.schema(_ALIGNED).parquet(stored)
    blocks = aligned.where("pairs IS NOT NULL").select("block", "pairs", "pair_counts")

    def spread(numbers, pairs, counts):
        for block, ids, found in zip(numbers, pairs, counts, strict=True):
            ids, found = np.frombuffer(ids, np.int64), np.frombuffer(found, np.int64)
            yield from zip([block] * len(ids), range(len(ids)), (ids >> 32).tolist(), (ids & 0xFFFFFFFF).tolist(), found.tolist(), strict=True)

    pairs = map_rows(blocks, spread, "block long, place int, a int, b int, n long")
    totals = pairs.groupBy("a", "b").agg(F.sum("n").alias("total"))
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    totals = totals.join(most, "b").select("a", "b", "total", (F.col("total") == F.col("most")).alias("best"))
    looked_up = pairs.join(totals, ["a", "b"]).select("block", "place", "total", "best")
    documents = aligned.where("pairs IS NULL").drop("pairs", "pair_counts")
    return documents.groupBy("block").cogroup(looked_up.groupBy("block")).applyInArrow(_add_counts, _COUNTED)


def _align(documents: DataFrame, byte_bpe: str, piece_model: str, links_at_once: int) -> DataFrame:
    """A row for each document with the places of its links' pairs in the list of its block,
    and a row for each block with that list."""
    fields = arrow_schema(_ALIGNED)

    def align(batches):
        aligner = shared_aligner(byte_bpe, piece_model)
        block, rows, links, size = TaskContext.get().partitionId() << 32, [], [], 0
        for ids, texts in columns_of(batches):
            for doc_id, found in zip(ids, aligner.align(texts), strict=True):
                at_a, at_b = found.links
                links.append(found.a[at_a].astype(np.int64) << 32 | found.b[at_b])
                digest = hashlib.sha256(found.written()).hexdigest() if len(at_a) else ""
                rows.append((doc_id, len(found.a), len(found.b), len(found.group_starts[0]), len(at_a), digest, block))
                size += len(at_a)
                if size >= links_at_once:
                    yield from _block(rows, links, fields)
                    block, rows, links, size = block + 1, [], [], 0
        if rows:
            yield from _block(rows, links, fields)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, _ALIGNED)


def _block(rows: list[tuple], links: list[np.ndarray], fields: pa.Schema) -> Iterable[pa.RecordBatch]:
    pairs, places, counts = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
    # Frequent pairs come first, so that most places are small numbers.
    order = np.argsort(-counts, kind="stable")
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order), dtype=np.uint32)
    ends = np.cumsum([len(part) for part in links])[:-1]
    own = [_pack_places(part) for part in np.split(place[places], ends)]
    yield as_batch([(*row, packed, None, None) for row, packed in zip(rows, own, strict=True)], fields)
    block = rows[0][-1]
    listed = pairs[order].astype(np.int64).tobytes(), counts[order].astype(np.int64).tobytes()
    yield as_batch([(None, 0, 0, 0, 0, "", block, None, *listed)], fields)


def _pack_places(places: np.ndarray) -> bytes:
    """Sorted places; the first byte tells how many bytes each takes."""
    width = 2 if not len(places) or places.max() < 1 << 16 else 4
    return bytes([width]) + np.sort(places).astype(f"<u{width}").tobytes()


def _add_counts(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    names = [field.split()[0] for field in _COUNTED.split(", ")]
    order = np.argsort(pairs.column("place").to_numpy())
    total, best = (pairs.column(name).to_numpy()[order] for name in ("total", "best"))
    sums, bests = [], []
    for packed in documents.column("links").to_pylist():
        places = np.frombuffer(packed, f"<u{packed[0]}", offset=1)
        sums.append(int(total[places].sum()))
        bests.append(int(best[places].sum()))
    columns = {name: documents.column(name) for name in documents.column_names}
    columns |= {"n_best": pa.array(bests, pa.int64()), "count_sum": pa.array(sums, pa.int64())}
    return pa.table({name: columns[name] for name in names})

