"""Byte-level views of text columns, for vectorised work inside tasks.

A batch of texts is one run of UTF-8 bytes plus the offset at which each text begins.
Words are runs of bytes outside a separator set, so every function here works on whole
batches at once and never builds a Python string per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry membership table for inclusive byte ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# White space of ASCII: space and tab to carriage return.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
# Everything in ASCII but digits and lower-case letters; text is lower-cased first.
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
# A-Z to a-z, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def free_name(name: str, docs: DataFrame) -> str:
    """A name for a passing column that none of the caller's has; names differ by more than case."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


# Caches that work on strings keeps in its workers; work on bytes frees them.
STRING_CACHES: list = []


def release_memory() -> None:
    """Return freed memory to the system; a worker that Spark reuses would hold on to its highest use."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of whole texts of about ``limit`` bytes.

    A null counts as an empty text. A text longer than the limit comes alone.
    """
    for cache in STRING_CACHES:
        cache.cache_clear()
    yield from _runs(column, limit)


def _runs(column: pa.Array, limit: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end
    release_memory()


def string_runs(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[str]]]:
    """Yield (first row, texts) for runs of whole texts of about ``limit`` bytes."""
    for row, _, offsets in _runs(column, limit):
        yield row, [x or "" for x in column.slice(row, len(offsets) - 1).to_pylist()]


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray):
    """First and past-the-end byte of every word, and the index of each text's first word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return start, end, np.searchsorted(start, offsets)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for one stretch of text."""
    def up(base: int) -> np.ndarray:
        out = np.full(CHUNK_BYTES, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return up(_BASE), up(_INVERSE)


def scramble(codes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit codes over all their bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * _MIX
    codes = (codes ^ (codes >> np.uint64(29))) * _MIX
    return codes ^ (codes >> np.uint64(32))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same in every process. Spans come in order and don't overlap.

    Long texts are read in stretches, so that only the spans take memory in proportion to the text.
    """
    power, inverse = _powers()
    before = [np.zeros(len(start), np.uint64), np.zeros(len(end), np.uint64)]
    stretches = len(data) // CHUNK_BYTES + 1
    scales, unscales = [np.array([pow(base, k * CHUNK_BYTES, 1 << 64) for k in range(stretches)], np.uint64) for base in (_BASE, _INVERSE)]
    total = np.zeros(1, np.uint64)
    for k in range(stretches):
        low = k * CHUNK_BYTES
        part = data[low:low + CHUNK_BYTES]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:len(part)], out=sums[1:])
        total = total[-1:] + sums * scales[k]
        for places, out in zip((start, end), before):
            a, b = np.searchsorted(places, low), np.searchsorted(places, low + len(part), "right")
            out[a:b] = total[places[a:b] - low]
    return scramble((before[1] - before[0]) * inverse[start % CHUNK_BYTES] * unscales[start // CHUNK_BYTES])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive word hashes; shorter input has none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _MIX + hashes[k:k + n]
    return scramble(total)


def sums_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values that lie in each row's span."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[offsets])
