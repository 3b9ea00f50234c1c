"""Words of whole text columns as NumPy arrays.

A word is a maximal run of characters other than the space and the controls
``\\t`` to ``\\r``, or other breaks where an operator names them.  Breaks are
ASCII, so single bytes in UTF-8 that occur inside no other character, and
words are found on the raw bytes of an Arrow column, for all its texts at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 21


def byte_table(members: Iterable[int]) -> np.ndarray:
    """Whether each byte is one of ``members``."""
    out = np.zeros(256, bool)
    out[list(members)] = True
    return out


_SPACE = byte_table([0x20, *range(0x09, 0x0E)])
#: All of ASCII but letters and digits, for words without punctuation.
SYMBOLS = byte_table(i for i in range(128) if not chr(i).isalnum())
_RNG = np.random.Generator(np.random.PCG64(20240415))
_BYTES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _BYTES.copy()
_LOWER[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """``bounds[i]`` to ``bounds[i + 1]`` are the words of text ``i``; ``start`` and ``end`` are byte positions."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next call."""
    got = _POWERS.get(base)
    if got is None or len(got) < n:
        got = np.full(max(n, 1), base, np.uint64)
        got[0] = 1
        np.multiply.accumulate(got, out=got)
        if n <= 2 * BLOCK:
            _POWERS[base] = got
    return got[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result; one to one."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(lengths: np.ndarray, most: int) -> Iterator[slice]:
    """Ranges of neighbours whose lengths add up to at most ``most``; a longer one stands alone."""
    ends, i = np.cumsum(lengths), 0
    while i < len(lengths):
        j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + most, "right")))
        yield slice(i, j)
        i = j


def batches(rows: Iterator[pa.RecordBatch], column: str, most: int = 2 * BLOCK) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, so memory follows bytes, not rows."""
    for batch in rows:
        n = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        for part in slices(n, most):
            yield batch.slice(part.start, part.stop - part.start)


def hashed(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are in order and don't overlap."""
    out, table = np.empty(len(start), np.uint64), _LOWER if lower else _BYTES
    inverse, i = pow(_BASE, -1, 2**64), 0
    while i < len(start):
        low = start[i]
        j = max(i + 1, int(np.searchsorted(end, low + BLOCK, "right")))
        n = int(end[j - 1] - low)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(table[data[low : low + n]] * powers(_BASE, n), out=sums[1:])
        a = start[i:j] - low
        out[i:j] = (sums[end[i:j] - low] - sums[a]) * powers(inverse, n)[a]
        i = j
    return mix(out + (end - start).astype(np.uint64))


def words(texts: pa.Array, lower: bool = False, breaks: np.ndarray = _SPACE) -> Words:
    """The words of every text between bytes in ``breaks``; ``lower`` hashes A-Z as a-z."""
    data, at = raw(texts)
    inside = ~breaks[data]
    first, last = inside.copy(), inside.copy()
    if len(data):
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = at[(at > 0) & (at < len(data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(hashed(data, start, end, lower), start, end, np.searchsorted(start, at))


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """The rolling polynomial hash of every ``n`` neighbouring words, over text borders too."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out, got, base = np.zeros(len(hashes) - n + 1, np.uint64), 0, 0xD1342543DE82EF95
    part, width = hashes, 1
    while width <= n:
        if n & width:
            out += part[got : got + len(out)] * np.uint64(pow(base, got, 2**64))
            got += width
        if 2 * width <= n:
            part = part[:-width] + part[width:] * np.uint64(pow(base, width, 2**64))
        width *= 2
    return mix(out)
