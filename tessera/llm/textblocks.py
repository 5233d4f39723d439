"""Whole texts as byte arrays, for vectorised work inside tasks.

A text column of an Arrow batch is handled in blocks of whole documents of
about ``BLOCK_BYTES`` each, so memory depends on the block size and on the
longest single document, never on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# ASCII capitals to small letters; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, UTF-8 bytes, offsets); a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    rows = len(column)
    if not rows:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + rows + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < rows:
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(max(end, first + 1), rows)
        yield (first, end, data[offsets[first]:offsets[end]],
               offsets[first:end + 1] - offsets[first])
        first = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


class SpanHashes:
    """64-bit hashes of any byte ranges of one block, from prefix sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        back = _powers_of(_INVERSE, len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * back[start])


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document index of each maximal run of word bytes."""
    inside = is_word[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    first, last = edges[edges < len(data)], edges[edges > 0] - 1
    start[first], end[last] = inside[first], inside[last]
    start = np.flatnonzero(start)
    return (start, np.flatnonzero(end) + 1,
            np.searchsorted(offsets, start, "right") - 1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray,
                 width: int) -> Iterator[np.ndarray]:
    """For each document the sorted hashes of its distinct word shingles.

    Capitals A-Z count as small letters. A document with fewer than ``width``
    words has one shingle, its whole word sequence; one without words has none.
    """
    start, end, doc = word_spans(data, offsets, is_word)
    words = SpanHashes(LOWER[data]).of(start, end)
    scale = np.uint64(_BASE)
    count = max(len(words) - width + 1, 0)
    grams = np.zeros(count, np.uint64)
    for i in range(width):
        grams = grams * scale + words[i:i + count]
    grams = mix(grams)
    bounds = np.searchsorted(doc, np.arange(len(offsets)))
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        if hi - lo >= width:
            yield np.unique(grams[lo:hi - width + 1])
        elif hi > lo:
            short = np.array([hi - lo], np.uint64)
            for i in range(lo, hi):
                short = short * scale + words[i:i + 1]
            yield mix(short)
        else:
            yield np.empty(0, np.uint64)
