"""Words and word n-grams of whole Arrow text columns as flat numpy arrays of 64-bit hashes.

A column is worked on in slices of a few megabytes, so memory does not depend on the batch
size; a document is never split.  Words are runs of bytes outside a separator class.  All
separators are ASCII, so working on UTF-8 bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | _U(1)
_GRAM = np.random.default_rng(21).integers(1, 1 << 63, 64, dtype=np.uint64) | _U(1)

_bytes = np.arange(256)
WHITE_SPACE = (_bytes == 0x20) | ((_bytes >= 0x09) & (_bytes <= 0x0D))
NOT_ALPHANUMERIC = (_bytes < 0x80) & ~(
    ((_bytes >= 0x30) & (_bytes <= 0x39)) | ((_bytes >= 0x61) & (_bytes <= 0x7A)))
_LOWER = np.where((_bytes >= 0x41) & (_bytes <= 0x5A), _bytes + 32, _bytes).astype(np.uint8)


def lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return _LOWER[data]


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is random."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


class TextSlice(NamedTuple):
    """Rows ``first`` to ``last`` of a column: their bytes, and where each row begins."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Whole rows of a text column, about ``limit`` bytes at a time; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield TextSlice(first, last, raw[at[first]:at[last]], at[first:last + 1] - at[first])
        first = last


class Words(NamedTuple):
    """Word hashes of several rows, and where each row's words begin (one more than rows)."""

    hashes: np.ndarray
    bounds: np.ndarray


def word_spans(part: TextSlice, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which each word of a slice begins and ends."""
    data, n = part.data, len(part.data)
    inside = np.zeros(n + 1, bool)
    np.logical_not(separators[data], out=inside[:n])
    begins = inside[:n].copy()
    begins[1:] &= ~inside[:n - 1]
    rows = part.bounds[:-1]
    rows = rows[rows < n]
    begins[rows] = inside[rows]
    ends = inside[:n] & ~inside[1:]
    last = part.bounds[1:] - 1
    last = last[last >= 0]
    ends[last] = inside[last]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def span_hashes(part: TextSlice, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of the given stretches of bytes."""
    data, n = _LOWER[part.data] if lower else part.data, len(part.data)
    power, inverse = _power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * power[:n], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def words_of(part: TextSlice, separators: np.ndarray, lower: bool = False,
             breaks: np.ndarray | None = None) -> Words:
    """Hash every word of every row.  ``breaks``: ascending byte offsets that begin a group
    of words (rows by default)."""
    bounds = part.bounds if breaks is None else breaks
    if not len(part.data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    if lower:
        part = part._replace(data=_LOWER[part.data])
    start, end = word_spans(part, separators)
    return Words(span_hashes(part, start, end), np.searchsorted(start, bounds))


class Grams(NamedTuple):
    """Hashes of word n-grams, the group each belongs to, and its first word's index."""

    hashes: np.ndarray
    group: np.ndarray
    start: np.ndarray


def grams_of(words: Words, k: int, whole_if_shorter: bool = False) -> Grams:
    """All runs of ``k`` consecutive words inside each group; with ``whole_if_shorter`` a
    group of fewer words, but not none, counts as one run."""
    hashes, bounds = words
    sizes = np.diff(bounds)
    counts = np.maximum(sizes - k + 1, 0)
    group = np.repeat(np.arange(len(sizes)), counts)
    ahead = np.cumsum(counts) - counts
    start = np.arange(len(group)) - ahead[group] + bounds[:-1][group]
    if len(start):
        slide = np.zeros(len(hashes) - k + 1, np.uint64)
        for j in range(k):
            slide += hashes[j:len(hashes) - k + 1 + j] * _GRAM[j % 64]
        out = mix(slide[start])
    else:
        out = np.zeros(0, np.uint64)
    if whole_if_shorter:
        short = np.flatnonzero((sizes > 0) & (sizes < k))
        if len(short):
            whole = np.array([
                np.sum(hashes[bounds[g]:bounds[g + 1]] * _GRAM[np.arange(sizes[g]) % 64],
                       dtype=np.uint64) + _U(sizes[g]) for g in short], np.uint64)
            out = np.concatenate([out, mix(whole)])
            group = np.concatenate([group, short])
            start = np.concatenate([start, bounds[short]])
            order = np.argsort(group, kind="stable")
            out, group, start = out[order], group[order], start[order]
    return Grams(out, group, start)


def distinct_by_group(hashes: np.ndarray, group: np.ndarray, groups: int
                      ) -> tuple[np.ndarray, np.ndarray]:
    """Each group's distinct values in ascending order, and where each group begins."""
    cuts = np.searchsorted(group, np.arange(groups + 1))
    values = hashes.copy()
    for a, b in zip(cuts[:-1], cuts[1:]):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    heads = cuts[:-1][cuts[:-1] < len(values)]
    keep[heads] = True
    seen = np.concatenate([[0], np.cumsum(keep)])
    return values[keep], seen[cuts]


def set_digests(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit digest of each group's set of values (zero for an empty set)."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ _U(_BASE)))])
    return total[bounds[1:]] - total[bounds[:-1]]


def long_lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Groups of 64-bit values as a list column of signed longs."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                    pa.array(np.ascontiguousarray(values).view(np.int64)))


class Tally:
    """Counts by 64-bit key, with further columns that depend on the key alone.

    Equal keys are merged now and then, so memory depends on the different keys.  ``full`` tells
    that there are more than ``limit`` of them.
    """

    def __init__(self, limit: int):
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.parts, self.held, self.room, self.full = [], 0, 2 * self.limit, False

    def add(self, keys: np.ndarray, counts: np.ndarray, *more: np.ndarray) -> None:
        self.parts.append((keys, counts, *more))
        self.held += len(keys)
        if self.held > self.room:
            self._merge()

    def take(self) -> list[np.ndarray] | None:
        """Keys in ascending order, their sums and the further columns; empties the tally."""
        if not self.held:
            return None
        self._merge()
        merged = self.parts[0]
        self._clear()
        return merged

    def _merge(self) -> None:
        keys, counts, *more = (np.concatenate(x) for x in zip(*self.parts))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        self.parts = [[keys[first], np.add.reduceat(counts[order], first), *(x[order[first]] for x in more)]]
        self.held = len(first)
        self.room = 2 * max(self.limit, self.held)
        self.full = self.held > self.limit
