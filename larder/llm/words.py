"""Word and shingle hashes of whole columns of text, in vector operations.

Words are the runs of characters between white space.  All functions run inside
tasks on one Arrow batch at a time; equal words have equal 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; a longer text is a chunk of its own.
CHUNK = 1 << 21
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
_UPPER = slice(ord("A"), ord("Z") + 1)
_LOWERED = _VALUE.copy()
_LOWERED[_UPPER] = _VALUE[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of the base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(
        np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full((1 << bits) - 1, base, np.uint64)]))
        for base in (_BASE, inverse)
    )


@dataclass
class Words:
    """The words of some texts, in order.

    ``first`` has the number of each text's first word, and one entry more;
    ``start`` and ``end`` are byte positions in ``data``.
    """

    data: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def windows(self, size: int) -> np.ndarray:
        """A hash for each word that starts ``size`` words; windows can run past a text's end."""
        n = max(0, len(self.hashes) - size + 1)
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = total * np.uint64(_BASE) + self.hashes[k : k + n]
        return mix(total)


def words_of(texts: pa.Array, lower: bool) -> Iterator[Words]:
    """The words of consecutive groups of ``texts``; with ``lower``, A-Z count as a-z.  Null texts have none."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK, "right")) - 1)
        yield _hashed(data[offsets[at] : offsets[upto]], offsets[at : upto + 1] - offsets[at], lower)
        at = upto


def _hashed(data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    n = len(data)
    # A blank between texts, so that no word spans two of them.
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~_SPACE[data]
    begins = inside[:n].copy()
    begins[1:] &= ~inside[: n - 1]
    borders = offsets[1:-1][offsets[1:-1] < n]
    begins[borders] = inside[borders]
    ends = inside[:n] & ~inside[1:]
    ends[borders[borders > 0] - 1] = inside[borders[borders > 0] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _powers(max(21, int(n).bit_length()))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWERED if lower else _VALUE)[data] * power[:n], out=total[1:])
    return Words(data, mix((total[end] - total[start]) * inverse[start]), start, end, np.searchsorted(start, offsets))


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Each text's set of ``size``-word shingles as sorted distinct hashes, letters A-Z lower-cased.

    A text with fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    for words in words_of(texts, lower=True):
        windows = words.windows(size)
        for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if last - first >= size:
                yield np.unique(windows[first : last - size + 1])
            else:
                total = np.full(min(1, last - first), last - first, np.uint64)
                for word in range(first, last):
                    total = total * np.uint64(_BASE) + words.hashes[word : word + 1]
                yield mix(total)
