"""Words and word shingles of whole texts as NumPy arrays, straight from Arrow string buffers.

A word is a maximal run of characters other than space and the controls 0x09-0x0D,
with A-Z lower-cased. Separators and letters are single bytes in UTF-8, so words are
cut on the bytes, for thousands of texts at once and without a Python string per word.
Every word gets a 64-bit hash, and a shingle hash is made from consecutive word hashes;
two different shingles share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are processed in slices of about this many bytes, which bounds the arrays in memory.
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BYTE_VALUES = np.random.default_rng(20_231).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_POSITION_FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                              0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS = (_powers(_BASE, 2 * SLICE_BYTES), _powers(_BASE_INVERSE, 2 * SLICE_BYTES))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of an Arrow string array and the n + 1 offsets of its texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), bounds


def slices(bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``size`` bytes; a longer text stands alone."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in text order, and for each text the range of its words (n + 1 bounds)."""
    low, high = int(bounds[0]), int(bounds[-1])
    data, bounds = data[low:high], bounds - low
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = _IS_WORD[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside
    ends = np.append(ends[:-1] & (~ends[1:] | cut[1:-1]), ends[-1])
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    up, down = _POWERS if len(data) <= len(_POWERS[0]) else (_powers(_BASE, len(data)), _powers(_BASE_INVERSE, len(data)))
    running = _BYTE_VALUES[_LOWER[data]]
    running *= up[: len(data)]
    np.cumsum(running, out=running)
    hashes = running[ends]
    hashes[1:] -= running[starts[1:] - 1]
    if len(starts) and starts[0]:
        hashes[0] -= running[starts[0] - 1]
    return mix(hashes * down[starts]), np.searchsorted(starts, bounds)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words has its whole word sequence as its only shingle, and one without words none.
    """
    words, ranges = word_hashes(data, bounds)
    joined = np.full(max(0, len(words) - width + 1), width, dtype=np.uint64)
    for k in range(width):
        joined += words[k : k + len(joined)] * _POSITION_FACTORS[k]
    joined = mix(joined)
    for first, last in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
        n = last - first
        if n >= width:
            found = np.sort(joined[first : last - width + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        elif n:
            yield mix(np.array([np.sum(words[first:last] * _POSITION_FACTORS[:n]) + np.uint64(n)], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)
