"""Runs of consecutive words, told apart by how often they occurred before."""

from __future__ import annotations

import numpy as np

from starlayer.llm.words import WordHashes, folded_words, mix, run_hashes


def shingles(text: bytes | None, length: int, hashes: WordHashes) -> np.ndarray:
    """Hashes of all runs of ``length`` words in text order. A shorter text is one run."""
    words = hashes.of(folded_words(text))
    return run_hashes(words, min(length, len(words))) if len(words) else words


def labelled(runs: np.ndarray) -> np.ndarray:
    """The runs, each mixed with its occurrence number, so that no two are equal."""
    if not len(runs):
        return runs
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    fresh = np.append(True, ordered[1:] != ordered[:-1])
    if fresh.all():
        return runs
    places = np.arange(len(runs))
    numbers = np.empty(len(runs), np.uint64)
    numbers[order] = places - np.maximum.accumulate(np.where(fresh, places, 0))
    return np.where(numbers > 0, mix(runs, numbers), runs)
