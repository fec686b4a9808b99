"""Words and word shingles of Arrow text columns, hashed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All functions work on a whole Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        factors = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole word."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a piece hold about ``limit`` bytes; a longer text stands alone."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes.astype(np.int64)) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 bounds between them (null: empty)."""
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the range of its words."""
    solid = ~_WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1] | edge[1:-1]
    last[:-1] &= ~solid[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word's bytes, A-Z lower-cased if asked."""
    sums = np.zeros(len(data) + 1, np.uint64)
    values = sums[1:]  # all steps work in place: an array of 8 bytes for each byte of text is large
    values[:] = _LOWER[data] if lower else data
    values += np.uint64(1)
    values *= _power(_BASE, len(data))
    np.cumsum(values, out=values)
    return mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of every run of ``k`` consecutive words; empty if there are fewer."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for j in range(1, k):
        total *= _STEP
        total += hashes[j:j + n]
    return mixed(total)


def long_runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """As ``runs``, at a cost that does not grow with ``k``."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(_BASE, len(hashes)), out=sums[1:])
    return mixed((sums[k:] - sums[:n]) * _power(_INVERSE, n))


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``k``-word shingles as sorted hashes.

    A text of fewer words is one shingle; a text without words has none.
    """
    data, bounds = text_bytes(column)
    starts, ends, ranges = word_bounds(data, bounds)
    hashes = word_hashes(data, starts, ends)
    shingles = runs(hashes, k)
    for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist(), strict=True):
        yield np.unique(shingles[a:b - k + 1]) if b - a >= k else runs(hashes[a:b], b - a) if b > a else hashes[:0]
