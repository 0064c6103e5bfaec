"""Word shingles of a text as 64-bit hashes, and their MinHash signature.

Words are the lower-cased runs between white space. A text of fewer words than
the shingle length is one shingle; a text without words has none.
"""

from __future__ import annotations

import numpy as np

PIECE_CHARS = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([[np.uint64(1)],
                                          np.full(n, base, dtype=np.uint64)]), dtype=np.uint64)


class WordHasher:
    """Hashes the words of a text with array operations, one piece of text at a time."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._up) <= n:
            size = 1 << int(n).bit_length()
            self._up = _powers(_BASE, size)
            self._down = _powers(pow(_BASE, -1, 1 << 64), size)

    def _piece(self, text: str) -> np.ndarray:
        raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
        if not len(raw):
            return np.empty(0, dtype=np.uint64)
        self._grow(len(raw))
        inside = np.zeros(len(raw) + 2, dtype=np.int8)
        inside[1:-1] = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
        edges = np.diff(inside)
        start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * self._up[:len(raw)], out=sums[1:])
        return mixed((sums[end] - sums[start]) * self._down[start])

    def words(self, text: str) -> np.ndarray:
        """One 64-bit hash for each word, in order."""
        text = text.lower()
        if len(text) <= PIECE_CHARS:
            return self._piece(text)
        parts, at = [], 0
        while at < len(text):
            end = min(len(text), at + PIECE_CHARS)
            while end < len(text) and text[end] not in " \t\n\v\f\r":
                end += 1
            parts.append(self._piece(text[at:end]))
            at = end
        return np.concatenate(parts)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words, sorted."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k:k + n]
    return np.unique(mixed(total))


def multipliers(count: int) -> np.ndarray:
    """Fixed odd multipliers, one for each MinHash function."""
    return mixed(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


def signature(values: np.ndarray, factors: np.ndarray, block: int = 2048) -> np.ndarray:
    """The smallest hash of the set under each function, as 32-bit values."""
    least = np.full(len(factors), _MASK, dtype=np.uint64)
    for at in range(0, len(values), block):
        part = values[at:at + block, None] * factors[None, :]
        np.minimum(least, part.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)
