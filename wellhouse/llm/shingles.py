"""Stable 64-bit hashes of words and of runs of words, computed in bulk."""
from __future__ import annotations

import re

import numpy as np
import xxhash

from wellhouse.llm.numbers import Kept

_MARKS = re.compile(r"[\W_]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(Kept):
    """Hash of a word in lower case without punctuation; 0 if nothing is left."""

    def __init__(self):
        super().__init__(_hash)


def _hash(word: str) -> int:
    plain = _MARKS.sub("", word.lower())
    return xxhash.xxh3_64_intdigest(plain) | 1 if plain else 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None, hashes: WordHashes) -> np.ndarray:
    words = (text or "").split()
    found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    return found[found != 0]


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words; shorter texts are one run."""
    if not len(words):
        return words
    count = max(1, len(words) - width + 1)
    out = np.zeros(count, np.uint64)
    for k in range(min(width, len(words))):
        out = out * _FACTOR + words[k:k + count]
    return mix(out)


def shingle_set(text: str | None, hashes: WordHashes, width: int = 5) -> np.ndarray:
    """The different runs of ``width`` words of a text, sorted."""
    return np.unique(windows(word_hashes(text, hashes), width))
