"""Hashed word shingles of whole texts, computed for a batch of documents at once.

Text is handled as UTF-8: the letters A-Z are lower-cased and words are the runs of
bytes between ASCII white space. A word's hash is a difference of running sums over
the batch, so the cost per byte does not depend on the number of words.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER_A_Z = np.arange(256, dtype=np.uint8)
_LOWER_A_Z[65:91] += 32
_WHITE_SPACE = np.zeros(256, dtype=bool)
_WHITE_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[_LOWER_A_Z]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hash the words of many texts; powers of the base are kept between batches."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._up) < n:
            self._up = _powers(_BASE, n)
            self._down = _powers(pow(_BASE, -1, 2**64), n)

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and for each text the index of its first word (one more at the end)."""
        data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
        self._grow(len(data))
        sums = np.empty(len(data) + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(_BYTE_VALUES[data] * self._up[: len(data)], out=sums[1:])
        gap = _WHITE_SPACE[data]
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        if len(gap) and not gap[0]:
            edges = np.concatenate(([0], edges))
        start, end = edges[0::2], edges[1::2]
        start = start[: len(end)]
        hashes = mix((sums[end] - sums[start]) * self._down[start] + (end - start).astype(np.uint64))
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        return hashes, np.searchsorted(start, begins)


def shingle_sets(hasher: WordHasher, texts: list[bytes], width: int = 5) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words, first = hasher.words(texts)
    joined = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        joined = (joined + words[k : k + len(joined)]) * np.uint64(0xD6E8FEB86659FD93)
    joined = mix(joined)
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            s = np.sort(joined[a : b - width + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif b > a:
            place = _BYTE_VALUES[: b - a]
            out.append(mix(np.sum(words[a:b] * place, keepdims=True)))
        else:
            out.append(np.empty(0, dtype=np.uint64))
    return out
