"""Words of whole texts as numbers, for work on word sequences inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash


def split_words(text: str | None) -> list[bytes]:
    """The runs of anything but ASCII white space, unchanged, in UTF-8; a null text has none."""
    return (text or "").encode().split()


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:  # bounds the memory that rare words take
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


class WordHashes:
    """64-bit hashes of words, remembered from text to text."""

    def __init__(self) -> None:
        self._known = _Hashes()

    def __call__(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self._known.__getitem__, words), np.uint64, len(words))


def sequence_hashes(hashes: np.ndarray, width: int, factor: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive words; other odd factors give independent hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    mixed, by = np.zeros(n, np.uint64), np.uint64(factor)
    for i in range(width):
        mixed *= by
        mixed += hashes[i : i + n]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    return mixed
