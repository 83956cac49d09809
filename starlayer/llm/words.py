"""Words of a text and their hashes.

Texts are handled as UTF-8 bytes. ``plain_words`` splits at ASCII white space and
changes nothing; ``folded_words`` also lower-cases A-Z and treats every ASCII
character other than a letter or digit as a gap. Letters beyond ASCII always belong
to words.
"""

from __future__ import annotations

import numpy as np
import xxhash

FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256)
)


def plain_words(text: bytes | None) -> list[bytes]:
    return text.split() if text else []


def folded_words(text: bytes | None) -> list[bytes]:
    return text.translate(FOLD).split() if text else []


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bounded number of words."""

    def __init__(self, most: int = 1 << 19):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` consecutive words.

    Runs are combined by doubling, so the work grows with the logarithm of the length.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    power, width, out, done = hashes, 1, None, 0
    rest = length
    while rest:
        if rest & 1:
            part = power[done : done + n]
            out = part if out is None else mix(out, part)
            done += width
        rest >>= 1
        if rest:
            power = mix(power[:-width], power[width:])
            width *= 2
    return out


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """An order-sensitive 64-bit mixture of two hash arrays."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x
