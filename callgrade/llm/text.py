"""Word and shingle hashing over whole Arrow batches of text, in NumPy.

Words are the runs of bytes outside ``[\\x20\\x09-\\x0D]``. A batch is hashed in one
go from its Arrow buffers, so the cost per word is a few array operations and no
Python object is made for it. Equal words always get equal hashes, on every worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text is worked through in pieces of about this many bytes, whatever the batch size.
CHUNK_BYTES, CHUNK_ROWS = 1 << 18, 1 << 13

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_rng = np.random.Generator(np.random.PCG64(20240501))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


@dataclass
class Words:
    """The words of a batch, in order: hash, row of the batch, words per row, and each word's last two bytes."""

    hash: np.ndarray
    row: np.ndarray
    counts: np.ndarray
    ending: np.ndarray


def slices(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text and CHUNK_ROWS rows; a longer text gets a range of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = max(at + 1, min(at + CHUNK_ROWS, int(np.searchsorted(ends, before + limit, "right"))))
        yield at, to
        at = to
    pa.default_memory_pool().release_unused()  # workers live on between tasks


def hash_words(column: pa.Array, lower: bool = False) -> Words:
    """Hash every word of a string column; null texts have no words."""
    column = column.fill_null("").cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    edges = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    border = np.zeros(len(data) + 1, dtype=bool)
    border[edges] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | border[1:])) + 1
    out = np.empty(len(starts), np.uint64)
    cuts = [*np.searchsorted(starts, np.arange(0, len(data), CHUNK_BYTES)), len(starts)]
    for a, b in zip(cuts, cuts[1:]):
        if a == b:
            continue
        first, last = starts[a], ends[b - 1]
        up, down = _power_tables(int(last - first) + 1)
        piece = data[first:last]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE[_LOWER[piece] if lower else piece] * up[: len(piece)], out=sums[1:])
        out[a:b] = (sums[ends[a:b] - first] - sums[starts[a:b] - first]) * down[starts[a:b] - first]
    at = np.searchsorted(starts, edges)
    counts = np.diff(at)
    last = [data[ends - 1], data[np.maximum(ends - 2, starts)]] if len(ends) else [np.zeros(0, np.uint8)] * 2
    last = [_LOWER[x].astype(np.uint16) if lower else x.astype(np.uint16) for x in last]
    return Words(mix(out), np.repeat(np.arange(len(column)), counts), counts, last[1] << np.uint16(8) | last[0])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one row, and each run's first word index."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total += words.hash[j : j + n] * STEP[j]
    at = np.flatnonzero(words.row[:n] == words.row[size - 1 :])
    return mix(total[at]), at


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return h.view(np.int64)
