"""Word hashes and word shingles of text columns, computed batch by batch in numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.  Every word gets a 64-bit
hash of its bytes, so that later steps compare and shuffle eight bytes a word
instead of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in runs of about this many bytes, which bounds the memory
# of one task whatever the batch size of the session is.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
# For hashes in which A-Z count as a-z.
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept between calls."""
    global _powers
    if len(_powers[0]) < n:
        n = max(n, SLICE_BYTES)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            tables.append(np.multiply.accumulate(factors))
        _powers = tuple(tables)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so equal stays equal and different stays different)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``max_bytes`` each, or one longer text."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0))
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield start, stop
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each text starts (one more entry for the end).  Null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(column) else np.empty(0, np.uint8)
    return data, offsets - offsets[0] if len(column) else np.zeros(1, np.int64)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end byte of every word, and per text the number of words before it."""
    inside = ~_SPACE[data]
    padded = np.concatenate(([False], inside, [False]))
    first = inside & ~padded[:-2]
    last = inside & ~padded[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """64-bit hash of each byte range [start, end), with A-Z as a-z if ``fold``."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((_FOLDED if fold else _CODES)[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, and per text the number of words before it."""
    data, offsets = text_bytes(column)
    starts, ends, first_word = word_spans(data, offsets)
    return hash_spans(data, starts, ends), first_word


def shingle_hashes(words: np.ndarray, first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within one text, and per text the number of shingles before it.

    A text of fewer words, but at least one, has its whole sequence as its only
    shingle.  A text without words has none.
    """
    counts = np.diff(first_word)
    rolled = words.copy()
    for k in range(1, min(size, len(words))):
        rolled[:-k] += words[k:] * np.uint64(pow(_BASE, k, 1 << 64))
    keep = np.ones(len(words), bool)
    # The last size-1 starts of a text reach beyond it; a short text keeps its first.
    tail = np.minimum(counts, size - 1)
    ends = first_word[1:]
    for k in range(1, size):
        has = tail >= k
        keep[ends[has] - k] = False
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        value = int(counts[i])
        for h in words[first_word[i]:ends[i]].tolist():
            value = (value * _BASE + h) & _MASK
        rolled[first_word[i]] = value
        keep[first_word[i]] = True
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(rolled[keep]), np.concatenate(([0], np.cumsum(shingles)))
