"""Words of Arrow text columns as numpy arrays, without a Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Words are named by 64-bit hashes; two different
words of a corpus of 10^9 distinct ones share a hash with a chance of 3 %.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; bounds the temporary arrays.
CHUNK_BYTES = 1 << 17
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED_VALUES = VALUES.copy()
FOLDED_VALUES[ord("A") : ord("Z") + 1] = VALUES[ord("a") : ord("z") + 1]


class Words(NamedTuple):
    """Byte ranges of words; the words of row r are those from first[r] to first[r + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text(self, i: int) -> str:
        return self.data[self.start[i] : self.end[i]].tobytes().decode("utf-8", "replace")


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the bounds of its rows in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def between(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray, cut: np.ndarray | None = None) -> Words:
    """The runs of bytes between separators; a run ends with its row.

    ``separator`` has a flag for each byte from the first bound to the last;
    so has ``cut``, which marks other bytes that begin a run.
    """
    low, size = int(bounds[0]), len(separator)
    begins, ends = ~separator, ~separator
    begins[1:] &= separator[:-1] if cut is None else separator[:-1] | cut[1:]
    ends[:-1] &= separator[1:] if cut is None else separator[1:] | cut[1:]
    at = bounds - low
    inner = at[at < size]
    begins[inner] = ~separator[inner]
    inner = at[at > 0] - 1
    ends[inner] = ~separator[inner]
    start = np.flatnonzero(begins) + low
    return Words(data, start, np.flatnonzero(ends) + low + 1, np.searchsorted(start, bounds))


def words_of(column: pa.Array | pa.ChunkedArray) -> Words:
    """The words of every row of a text column."""
    data, bounds = utf8(column)
    return between(data, bounds, SPACES[data[bounds[0] : bounds[-1]]])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash's entropy over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte base and of its inverse, modulo 2^64."""
    out = []
    for base in (BYTE_BASE, pow(BYTE_BASE, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def word_hashes(words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit polynomial hash of every word; ``fold_case`` reads A-Z as a-z."""
    data, start, end, _ = words
    values = FOLDED_VALUES if fold_case else VALUES
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        base = start[i]
        j = max(i + 1, int(np.searchsorted(end, base + CHUNK_BYTES, "right")))
        size = int(end[j - 1] - base)
        up, down = _powers(max(CHUNK_BYTES, 1 << size.bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[base : base + size]] * up[:size], out=sums[1:])
        a, b = start[i:j] - base, end[i:j] - base
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` consecutive hashes.

    Windows of 2, 4, 8, ... are joined from two halves, so the work grows with
    the logarithm of the length.
    """
    total = len(hashes) - length + 1
    if total <= 0:
        return np.zeros(0, np.uint64)
    out, done, half, span = None, 0, hashes, 1
    while True:
        power = np.uint64(pow(WORD_BASE, span, 1 << 64))
        if length & span:
            tail = half[done : done + total]
            out = tail if out is None else out * power + tail
            done += span
        if done == length:
            return mix(out)
        half = half[:-span] * power + half[span:]
        span *= 2


def buckets_of(hashes: np.ndarray, count: int) -> tuple[list[int], list[np.ndarray]]:
    """Deal hashes in ascending order into ``count`` equal ranges: the ranges that have any, and the hashes of each."""
    own = ((hashes >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    full, first = np.unique(own, return_index=True)
    return full.tolist(), np.split(hashes, first[1:]) if len(full) else []


class WordMemo:
    """Runs a costly function once for each distinct word, not for each occurrence.

    ``compute`` maps a list of words to an Arrow array of as many values.  At
    most ``limit`` words are remembered, besides those of the current batch.
    """

    def __init__(self, compute: Callable[[list[str]], pa.Array], limit: int = 500_000):
        self.compute, self.limit = compute, limit
        self.hashes = np.zeros(0, np.uint64)
        self.values: pa.Array | None = None

    def of(self, words: Words) -> pa.Array:
        """The value of every word, in order."""
        distinct, where, inverse = np.unique(word_hashes(words), return_index=True, return_inverse=True)
        known = np.searchsorted(self.hashes, distinct, "right") > np.searchsorted(self.hashes, distinct)
        if self.values is None or not known.all():
            self._learn(distinct, known, [words.text(i) for i in where[~known]])
        return self.values.take(pa.array(np.searchsorted(self.hashes, distinct)[inverse]))

    def _learn(self, distinct: np.ndarray, known: np.ndarray, texts: list[str]) -> None:
        new = self.compute(texts)
        hashes, values = self.hashes, self.values
        if values is None:
            hashes, values = hashes[:0], new[:0]
        elif len(hashes) + len(new) > self.limit:
            hashes = distinct[known]
            values = values.take(pa.array(np.searchsorted(self.hashes, hashes)))
        hashes = np.concatenate([hashes, distinct[~known]])
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.values = pa.concat_arrays([values, new]).take(pa.array(order))
