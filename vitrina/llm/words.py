"""Words of a text and their hashes, for code that runs on batches of rows.

A word is a run of bytes other than the six ASCII white-space characters, so
no-break spaces and the like belong to words."""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CACHED_WORDS = 200_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def split_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same in every process."""
    return np.fromiter(map(_hashes.__getitem__, words), dtype=np.uint64, count=len(words))


def rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The Rabin-Karp hash of every run of ``length`` words, modulo 2**64."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = words[:n].copy()
    for i in range(1, length):
        total *= _MULTIPLIER
        total += words[i : n + i]
    return total


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread permutation of 64-bit values, another one for each seed."""
    x = values ^ np.uint64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
