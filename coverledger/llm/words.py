"""Texts of an Arrow column as byte arrays: words, word hashes and word shingles.

A word is a run of characters between ASCII white space; A-Z count as a-z. Work goes slice by
slice, so memory follows the slice and not the batch; only a text longer than a slice makes a
larger one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_WORD_BYTE = BYTE_VALUES.copy()
_WORD_BYTE[65:91] = BYTE_VALUES[97:123]
_WORD_BYTE[WHITE] = 0
_BASE = 0x9E3779B97F4A7C15
_up = _down = np.ones(1, np.uint64)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rising powers of an odd number and of its inverse, modulo 2^64."""
    global _up, _down
    if len(_up) < size:
        _up, _down = (
            np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b % 2**64, np.uint64)]))
            for b in (_BASE, pow(_BASE, -1, 2**64))
        )
    return _up, _down


def hash_segments(data: np.ndarray, table: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each segment of bytes; segment i runs from ``starts[i]`` to the next start.

    ``table`` gives the value of each byte; bytes of value 0 at a segment's end don't count.
    """
    bounds = np.append(starts, len(data))
    sums, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + SLICE_BYTES, "right")) - 1)
        begin, end = bounds[i], bounds[j]
        up, down = _powers(max(SLICE_BYTES, end - begin))
        at = starts[i:j] - begin
        sums[i:j] = np.add.reduceat(table[data[begin:end]] * up[: end - begin], at) * down[at]
        i = j
    return mix(sums)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)), offsets


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of whole texts of about ``limit`` bytes."""
    data, offsets = text_buffer(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(rows, max(end, row + 1))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the byte where each starts, and each text's first word index."""
    white = WHITE[data]
    first = ~white
    first[1:] &= white[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    first[inner] = ~white[inner]
    starts = np.flatnonzero(first)
    return hash_segments(data, _WORD_BYTE, starts), starts, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside a text, and each text's first shingle index.

    A text of fewer words has one shingle, of all its words; a text without words has none.
    """
    counts = np.diff(firsts)
    left = np.repeat(firsts[1:], counts) - np.arange(len(words))
    factors, _ = _powers(width + 1)
    total = words * factors[1]
    for j in range(1, width):
        total[:-j] += words[j:] * factors[j + 1] * (left[:-j] > j)
    whole = left >= width
    short = firsts[:-1][(counts > 0) & (counts < width)]
    whole[short] = True
    made = np.concatenate([[0], np.cumsum(whole)])
    return mix(total[whole]), made[firsts]
