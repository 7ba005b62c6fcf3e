"""Vectorised word hashing over Arrow string arrays.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``; A-Z
counts as a-z. Each word becomes a 64-bit hash of its bytes, computed for a
whole batch at once, so no Python code runs per word or per document.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Blanks and all ASCII marks: only letters, digits and non-ASCII bytes are left.
MARKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def to_lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z turned into a-z."""
    return _LOWER[data]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the n + 1 offsets of the
    texts in them. A null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64."""
    base = 0xD6E8FEB86659FD93
    n = 1 << bits
    up, down = np.empty(n, np.uint64), np.empty(n, np.uint64)
    up[0] = down[0] = 1
    size, a, b = 1, base, pow(base, -1, 1 << 64)
    while size < n:  # the second half is the first times base^size
        up[size : 2 * size] = up[:size] * np.uint64(a)
        down[size : 2 * size] = down[:size] * np.uint64(b)
        size, a, b = 2 * size, a * a % (1 << 64), b * b % (1 << 64)
    return up, down


def word_bounds(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word; words never span two texts."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~gaps[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


_CHUNK = 16


def word_hashes(column: pa.Array, gaps: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the n + 1 offsets of the
    texts in them. ``gaps`` says which bytes separate words."""
    data, offsets = text_bytes(column)
    starts, ends = word_bounds(data, offsets, gaps)
    return hash_spans(_LOWER[data], starts, ends), np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span ``data[start:end]``; spans are disjoint and
    ascending. The hash depends on the bytes alone."""
    out = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # in stretches, so the tables of powers stay small
        origin = starts[first]
        last = int(np.searchsorted(ends, origin + (1 << _CHUNK), "right"))
        bits = _CHUNK
        if last <= first:  # one span longer than a stretch
            last = first + 1
            bits = int(ends[first] - origin).bit_length() + 1
        up, down = _powers(bits)
        part = data[origin : ends[last - 1]].astype(np.uint64) + np.uint64(1)
        part *= up[: len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        a, b = starts[first:last] - origin, ends[first:last] - origin
        out[first:last] = (sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64) * np.uint64(_MULTIPLIER)
        first = last
    return mix(out)


def shingles(words: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words of each text, in order, and the
    texts' offsets in them. A text with fewer words gives its whole sequence
    as one shingle; one without words gives none."""
    counts = np.diff(offsets)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(sizes)])
    text = np.repeat(np.arange(len(counts)), sizes)
    at = offsets[:-1][text] + np.arange(out_offsets[-1]) - out_offsets[:-1][text]
    left = offsets[1:][text] - at
    out = np.zeros(len(at), np.uint64)
    for i in range(width):
        here = left > i
        value = words[np.where(here, at + i, 0)] if len(words) else np.zeros(len(at), np.uint64)
        out = np.where(here, mix(out * np.uint64(_MULTIPLIER) + value + np.uint64(i + 1)), out)
    return out, out_offsets


def distinct_per_text(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text in ascending order, with offsets."""
    kept = [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    sizes = np.array([len(x) for x in kept], np.int64)
    return (np.concatenate(kept) if kept else values[:0]), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def small_batches(batches, column: str, most: int = 1 << 20):
    """Cut record batches so that the texts of each part take about ``most``
    bytes at most; one longer text stays whole. It bounds a task's memory
    whatever the lengths of the texts."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last
