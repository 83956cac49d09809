"""Elias-Fano encoding of a non-decreasing sequence of whole numbers.

A value is cut in two: the low bits are packed side by side, the high part is kept in
unary in a bit vector. That takes about two bits a value beyond the low ones. The place
of every 256th set bit is stored too, so ``sequence[i]`` reads only a few bytes.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<qqBqq")
_STEP = 256


class EliasFano:
    def __init__(self, count: int, least: int, low_bits: int, low: np.ndarray, high: np.ndarray, places: np.ndarray):
        self.count, self.least, self.low_bits = count, least, low_bits
        self.low, self.high, self.places = low, high, places

    @classmethod
    def encode(cls, values) -> EliasFano:
        values = np.asarray(values, np.int64)
        if not len(values):
            return cls(0, 0, 0, np.empty(0, np.uint8), np.empty(0, np.uint8), np.empty(0, "<u8"))
        least = int(values[0])
        offsets = values.astype(np.uint64) - np.uint64(least % (1 << 64))
        low_bits = max(0, (int(offsets[-1]) // len(values)).bit_length() - 1)
        bits = (offsets[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        at = (offsets >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
        unary = np.zeros(int(at[-1]) + 1, np.uint8)
        unary[at] = 1
        pack = lambda x: np.packbits(x, bitorder="little")
        return cls(len(values), least, low_bits, pack(bits.astype(np.uint8).ravel()), pack(unary), at[::_STEP].astype("<u8"))

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.count:
            raise IndexError(i)
        start = int(self.places[i // _STEP])
        skip, byte = i % _STEP, start // 8
        ones = np.empty(0, np.int64)
        window = 64
        while len(ones) <= skip:
            bits = np.unpackbits(self.high[byte : byte + window], bitorder="little")
            ones = np.flatnonzero(bits[start - 8 * byte :])
            window *= 4
        high = start + int(ones[skip]) - i
        first = i * self.low_bits
        packed = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        return self.least + (high << self.low_bits | packed >> first % 8 & (1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        if not self.count:
            return np.empty(0, np.int64)
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        bits = np.unpackbits(self.low, bitorder="little")[: self.count * self.low_bits].reshape(self.count, self.low_bits)
        low = (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        offsets = (ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits) | low
        return (offsets + np.uint64(self.least % (1 << 64))).astype(np.int64)

    def to_bytes(self) -> bytes:
        head = _HEAD.pack(self.count, self.least, self.low_bits, len(self.low), len(self.high))
        return head + self.low.tobytes() + self.high.tobytes() + self.places.tobytes()

    @classmethod
    def from_buffer(cls, data: bytes, at: int = 0) -> tuple[EliasFano, int]:
        """The sequence stored at ``at`` and the place after it."""
        count, least, low_bits, n_low, n_high = _HEAD.unpack_from(data, at)
        at += _HEAD.size
        low = np.frombuffer(data, np.uint8, n_low, at)
        high = np.frombuffer(data, np.uint8, n_high, at + n_low)
        places = np.frombuffer(data, "<u8", -(-count // _STEP), at + n_low + n_high)
        return cls(count, least, low_bits, low, high, places), at + n_low + n_high + places.nbytes
