"""Vectorised word splitting and hashing over Arrow text columns.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and
carriage return.  These are single bytes in UTF-8, so words are found and hashed on the raw
bytes of a column, without building a Python string for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; temporary arrays take about 40 times this.
SLICE_BYTES = 2 << 20
_HASH_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_CHAIN = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse modulo 2^64."""
    size = max(_HASH_BYTES, 1 << (n - 1).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _POWERS[size] = both[0], both[1]
    up, down = _POWERS[size]
    return up[:n], down[:n]


@dataclass
class Words:
    """Words of several texts in order: hashes, byte spans, and each text's first word."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # words before each text, and the total

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each text's offsets in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Find and hash every word; with ``lower``, A-Z count as a-z in the hashes."""
    data, offsets = text_bytes(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    word = ~_SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    filled = offsets[:-1] < offsets[1:]
    begin, end = offsets[:-1][filled], offsets[1:][filled] - 1
    first[begin], last[end] = word[begin], word[end]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    table = _BYTE[_LOWER] if lower else _BYTE
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _HASH_BYTES, "right")))
        low, high = starts[at], ends[to - 1]
        up, down = powers(int(high - low) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(table[data[low:high]] * up[:-1], out=sums[1:])
        s = starts[at:to] - low
        hashes[at:to] = (sums[ends[at:to] - low] - sums[s]) * down[s]
        at = to
    return Words(data, mix(hashes), starts, ends, np.searchsorted(starts, offsets))


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every ``k`` consecutive words, also across texts: mask those with ``inside``."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for j in range(1, k):
        out *= _CHAIN
        out += hashes[j : n + j]
    return mix(out)


def owners(bounds: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def inside(bounds: np.ndarray, k: int) -> np.ndarray:
    """Whether ``k`` words from each start lie in one text, for the starts of ``runs``."""
    n = max(0, int(bounds[-1]) - k + 1)
    return np.arange(n) + k <= bounds[1:][owners(bounds)[:n]]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
