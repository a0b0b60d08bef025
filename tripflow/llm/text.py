"""Hashing of words and n-grams straight from Arrow string buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Its 64-bit hash is a polynomial over its bytes, so the hashes of all
words of many texts come from one running sum instead of a Python loop over words.
Missing texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
END = np.uint64(0)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values(fold: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold:
        codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * BASE) | np.uint64(1)


_FOLDED, _EXACT = _byte_values(True), _byte_values(False)


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < length:
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        size = max(length, SLICE_BYTES + 1)
        _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, BASE)]))
        _inverses = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, inverse)]))
    return _powers, _inverses


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into row ranges of about ``size`` bytes.

    Yields first row, end row, the bytes of the range and its row offsets. A row is never
    cut, so one long text makes one long slice.
    """
    binary = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(binary.buffers()[1], dtype=np.int64)
    offsets = offsets[binary.offset:binary.offset + len(binary) + 1]
    buffer = binary.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(binary):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(binary))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def hashed_words(data: np.ndarray, offsets: np.ndarray,
                 fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in reading order, and the number of words of each row.

    ``fold`` treats A-Z as a-z.
    """
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets) - 1, dtype=np.int64)
    inside = ~_IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads], ends[tails] = inside[heads], inside[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED if fold else _EXACT)[data] * powers[:len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * inverses[start])
    return hashes, np.diff(np.searchsorted(start, offsets))


def word_shingles(hashes: np.ndarray, counts: np.ndarray,
                  size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and how many each row has.

    A row with fewer words has its whole sequence as one shingle; a row without words has none.
    """
    ends = np.cumsum(counts)
    begin = np.repeat(ends - counts, counts)
    end = np.repeat(ends, counts)
    at = np.arange(len(hashes))
    at = np.flatnonzero((at + size <= end) | ((at == begin) & (end - begin < size)))
    limit, total = end[at], np.zeros(len(at), dtype=np.uint64)
    for step in range(size):
        here = np.minimum(at + step, max(len(hashes) - 1, 0))
        factor = mix(np.array([step + 1], dtype=np.uint64) * BASE)[0] | np.uint64(1)
        total += np.where(at + step < limit, hashes[here], np.uint64(0)) * factor
    return mix(total), np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))


def byte_ngrams(data: np.ndarray, offsets: np.ndarray,
                size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` bytes within a row, and how many each row has."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    if len(data) < size:
        return np.zeros(0, dtype=np.uint64), counts
    codes = np.zeros(len(data) - size + 1, dtype=np.uint64)
    for step in range(size):
        codes = codes * np.uint64(257) + data[step:len(data) - size + 1 + step].astype(np.uint64)
    inside = np.repeat(offsets[1:], np.diff(offsets))[:len(codes)] - np.arange(len(codes)) >= size
    return mix((codes[inside] + np.uint64(size)) * BASE), counts


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each row's values, where row ``i`` owns the next ``counts[i]`` of them."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]
