"""Word boundaries and 64-bit hashes over whole Arrow text columns.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  All functions work on flat arrays, so a
batch costs a few array passes rather than a Python step per word.  Hashes
depend only on the bytes, which makes them the same name for the same word in
every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BREAKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
IS_BREAK = np.zeros(256, bool)
IS_BREAK[list(BREAKS)] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 18
_tables: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (bijective)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def powers(n: int, base: int = BASE) -> np.ndarray:
    """The first n powers of an odd base, modulo 2**64."""
    if len(_tables.get(base, ())) < n:
        steps = np.full(max(n, BLOCK), base, np.uint64)
        steps[0] = 1
        _tables[base] = np.multiply.accumulate(steps)
    return _tables[base][:n]


def run_hashes(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each of the consecutive runs that ``lengths`` cuts ``values`` into (none empty)."""
    ends = np.cumsum(lengths)
    out, done, at = np.empty(len(lengths), np.uint64), 0, 0
    while done < len(lengths):
        upto = max(done + 1, int(np.searchsorted(ends, at + BLOCK, side="right")))
        part = values[at:ends[upto - 1]]
        first = ends[done:upto] - lengths[done:upto] - at
        terms = (part.astype(np.uint64) + np.uint64(1)) * powers(len(part))
        # Dividing by the power at a run's start makes its hash the same wherever it lies.
        out[done:upto] = np.add.reduceat(terms, first) * powers(len(part), pow(BASE, -1, 1 << 64))[first]
        done, at = upto, int(ends[upto - 1])
    return mix(out + lengths.astype(np.uint64))


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset where each row begins (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return flat[edges[0]:edges[-1]], edges - edges[0]


class Words:
    """The words of a batch of texts, in order: where each lies and which row it is in."""

    def __init__(self, column, lower: bool = False):
        data, self.edges = text_bytes(column)
        gap = IS_BREAK[data]
        before = np.empty(len(data), bool)
        before[1:] = gap[:-1]
        inner = self.edges[:-1][self.edges[:-1] < len(data)]
        before[inner] = True
        start = before & ~gap
        self.start = np.flatnonzero(start)
        kept = data[~gap]
        # The number of word bytes before a word's start tells its length.
        rank = np.flatnonzero(start[~gap])
        self.length = np.diff(np.append(rank, len(kept)))
        self.hash = run_hashes(LOWER[kept] if lower else kept, self.length)
        self.row = np.searchsorted(self.edges, self.start, side="right") - 1
        self.counts = np.bincount(self.row, minlength=len(self.edges) - 1)

    def __len__(self) -> int:
        return len(self.start)


def window_hashes(names: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive names, by doubling; shorter input gives none."""
    n = len(names) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    base = powers(size + 1)
    total, done, block, width = np.zeros(n, np.uint64), 0, names, 1
    while True:
        if size & width:
            total += base[done] * block[done:done + n]
            done += width
        if done == size:
            return mix(total)
        block = block[:-width] + base[width] * block[width:]
        width *= 2
