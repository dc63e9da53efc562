"""Vectorised hashing of a text column, straight from its Arrow buffers.

Spark deals the rows to tasks; these helpers let one task hash the bytes, words and
shingles of many texts with a few numpy passes instead of a Python loop per word.
Texts are handled in chunks of about ``CHUNK_BYTES``, so memory does not depend on the
batch size; a longer text is a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

# Odd, so it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

# The bytes \x20 and \x09-\x0D separate words.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive runs of texts; null texts are empty."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    n = len(column)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(at, at[first] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, first + 1), n)
        yield first, end, data[at[first] : at[end]], at[first : end + 1] - at[first]
        first = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash; any span's hash follows from its two ends."""
    global _powers, _inverses
    n = len(data)
    if len(_powers) <= n:
        size = max(n + 1, CHUNK_BYTES + 1)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.cumprod(steps, dtype=np.uint64)
    out = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[:n], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each span [start, end), whatever its place in the text."""
    return mixed((prefix[end] - prefix[start]) * _inverses[start])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the range of words of each text."""
    inside = ~IS_SPACE[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    edges = offsets[1:-1]
    before[edges[edges < len(data)]] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` lower-cased words.

    A text of fewer words has its whole word sequence as its only shingle; a text
    without words has an empty set.
    """
    data = LOWER[data]
    starts, ends, ranges = words(data, offsets)
    hashes = span_hashes(prefix_hashes(data), starts, ends)
    n = len(hashes)
    rolled = np.zeros(max(n - width + 1, 0), np.uint64)
    for k in range(width):
        rolled = mixed(rolled + hashes[k : k + len(rolled)])
    sets = []
    for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist(), strict=True):
        if b - a >= width:
            sets.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:
            short = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                short = mixed(short + hashes[k : k + 1])
            sets.append(short)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def padded(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts with ``width`` spaces before and after each, so that no window spans two texts."""
    texts = len(offsets) - 1
    out = np.full(len(data) + (texts + 1) * width, 0x20, np.uint8)
    shift = width * np.arange(1, texts + 1)
    out[np.arange(len(data)) + np.repeat(shift, np.diff(offsets))] = data
    return out, np.append(offsets[:-1] + shift, len(out))


def window_buckets(data: np.ndarray, width: int, bits: int) -> np.ndarray:
    """Bucket of 2**bits of the ``width`` bytes from each position on; the last ones wrap round."""
    x = data.astype(np.uint32)
    out = np.zeros(len(x), np.uint32)
    for k in range(width):
        out = out * np.uint32(0x01000193) + np.roll(x, -k)
    return (out * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
