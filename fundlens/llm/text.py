"""Words and window hashes of many texts at once, as numpy arrays."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

_GOLDEN = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_numbers(n: int, salt: int = 0) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers; another ``salt`` gives others."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(salt << 20)
    return mix(steps * np.uint64(_GOLDEN)) | np.uint64(1)


class WordIds(dict):
    """Word (bytes) to its 64-bit hash, remembered for words already seen."""

    LIMIT = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


class WordBatch:
    """The words of a batch of texts in one array.

    Words are maximal runs without ASCII white space (``bytes.split``); a null text
    has none. ``ids`` holds a 64-bit hash per word, ``owner`` the text's position in
    the batch and ``place`` the word's position in its text.
    """

    def __init__(self, texts: pa.Array, known: WordIds):
        raw = texts.cast(pa.large_binary()).to_pylist()
        self.words = [t.split() if t else [] for t in raw]
        self.sizes = np.fromiter(map(len, self.words), np.int64, len(self.words))
        total = int(self.sizes.sum())
        self.ids = np.fromiter(map(known.__getitem__, chain.from_iterable(self.words)), np.uint64, total)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.owner = np.repeat(np.arange(len(self.words)), self.sizes)
        self.place = np.arange(total) - self.starts[self.owner]

    def windows(self, size: int) -> np.ndarray:
        """Start positions of the windows of ``size`` words that lie within one text."""
        return np.flatnonzero(self.place + size <= self.sizes[self.owner])

    def hashes(self, at: np.ndarray, size: int, salt: int = 0) -> np.ndarray:
        """64-bit hashes of the word windows that start at positions ``at``."""
        out = np.zeros(len(at), np.uint64)
        for k, m in enumerate(odd_numbers(size, salt)):
            out += self.ids[at + k] * m
        return mix(out)
