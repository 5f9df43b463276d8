"""Stretches of words that repeat with a fixed period, such as looping boilerplate.

A run is a stretch of one text in which words ``period`` apart are identical,
as long as it can be, with its smallest period, at least ``REPEATS`` periods and
``SHORTEST`` words long.

Periods up to ``DIRECT`` are found by comparing every word with the one that many
words on.  Longer ones are found scale by scale.  At a scale of width k, every k
consecutive words have a hash, and the smallest hash among k neighbours marks a
place.  Inside a run whose period fits the scale the marks repeat at exactly that
distance, so two successive equal marks give a place and a period, from which
the run is followed to both ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.exchange import groups_of
from aerolake.llm.words import Words, mix, powers

DIRECT = 10
REPEATS, SHORTEST = 4, 6
BATCH_BYTES = 2 << 20
SPANS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def scales(longest: int) -> Iterator[tuple[int, int]]:
    """The smallest and largest period of each scale, for texts of up to ``longest`` words.

    A width of at most 1.5 periods leaves room in any run for two equal marks.
    """
    width = DIRECT
    while REPEATS * (width + 1) <= longest:
        low, width = width + 1, 3 * (width + 1) // 2
        yield low, width


class Ladder:
    """Hashes of 1, 2, 4, ... consecutive words from every position of a batch."""

    def __init__(self, words: np.ndarray, widest: int):
        self.steps = [words]
        while 1 << len(self.steps) <= min(widest, len(words)):
            last, half = self.steps[-1], 1 << len(self.steps) - 1
            self.steps.append(self._joined(last[:-half], last[half:]))

    @staticmethod
    def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return mix(left * powers(2)[1] + right)

    def windows(self, width: int) -> np.ndarray:
        """Hashes of ``width`` consecutive words, by two steps that may overlap."""
        level = width.bit_length() - 1
        step, n = self.steps[level], len(self.steps[0]) - width + 1
        return self._joined(step[:n], step[width - (1 << level):][:n])

    def alike(self, a: np.ndarray, b: np.ndarray, room: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words agree from places ``a`` and ``b`` on (or before them), at most ``room``."""
        done = np.zeros(len(a), np.int64)
        for level in range(len(self.steps) - 1, -1, -1):
            step, width = self.steps[level], 1 << level
            open_ = np.arange(len(a))
            while len(open_):
                open_ = open_[done[open_] + width <= room[open_]]
                shift = -done[open_] - width if back else done[open_]
                open_ = open_[step[a[open_] + shift] == step[b[open_] + shift]]
                done[open_] += width
        return done


def _marks(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose hash is the smallest of ``width`` neighbours and comes again, with the distance to that."""
    if len(hashes) <= width:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    least = [hashes]
    while 1 << len(least) <= width:
        half = 1 << len(least) - 1
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    top, n = len(least) - 1, len(hashes) - width + 1
    window = np.minimum(least[top][:n], least[top][width - (1 << top):][:n])
    at = np.flatnonzero((hashes[:n - 1] == window[:-1]) & (window[1:] == window[:-1]))
    value, after = hashes[at], at + 1
    for level in range(top, -1, -1):
        row = least[level]
        skip = (after < len(row)) & (row[np.minimum(after, len(row) - 1)] > value)
        after = after + (skip.astype(np.int64) << level)
    return at, after - at


def find_runs(words: Words) -> np.ndarray:
    """All runs of a batch: rows of text number, start, length and period, by text, start and period.

    Starts are word numbers within the text.
    """
    edges = np.concatenate([[0], np.cumsum(words.counts)])
    found = []
    for lag in range(1, DIRECT + 1):
        same = np.zeros(max(len(words) - lag, 0) + 2, np.int8)
        same[1:-1] = (words.hash[lag:] == words.hash[:-lag]) & (words.row[lag:] == words.row[:-lag])
        step = np.diff(same)
        start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1) + lag
        found.append(np.stack([start, end, np.full(len(start), lag)]))
    for low, width in scales(int(words.counts.max(initial=0))):
        # Shorter texts have no room for runs of this scale.
        long = words.counts >= REPEATS * low
        place = np.flatnonzero(long[words.row])
        begin, end = edges[:-1][words.row[place]], edges[1:][words.row[place]]
        ladder = Ladder(words.hash[place], width)
        if len(place) < 2 * width:
            continue
        at, period = _marks(ladder.windows(width), width)
        fits = (period >= low) & (period <= width)
        at, period = at[fits], period[fits]
        within = place[at] + period < end[at]
        at, period = at[within], period[within]
        right = ladder.alike(at, at + period, end[at] - place[at] - period)
        left = ladder.alike(at, at + period, place[at] - begin[at], back=True)
        found.append(np.stack([place[at] - left, place[at] + right + period, period]))
    start, end, period = np.concatenate(found, axis=1)
    real = end - start >= np.maximum(SHORTEST, REPEATS * period)
    start, end, period = start[real], end[real], period[real]
    # A stretch found under several periods counts under the smallest.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[first], end[first], period[first]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    row = words.row[start] if len(start) else start
    return np.stack([row, start - edges[row], end - start, period])


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find the runs in every text, and what is left with each run reduced to its first period.

    Returns the input's columns with ``run_spans`` (start, length and period of
    each run in words, by start and period) and ``run_collapsed`` (the words that
    no run repeats, joined by single spaces); these replace columns of the same
    name.  A null text has no runs and stays null.  Texts are handled one by one,
    so repeated rows and ids have no effect, and an empty table gives none.
    """
    docs = docs.drop("run_spans", "run_collapsed")
    names = list(docs.columns)

    def run(batches):
        for table in groups_of(batches, text, BATCH_BYTES):
            words = Words(table[text])
            row, start, length, period = find_runs(words)
            ends = np.cumsum(words.counts)
            first = ends - words.counts
            steps = np.zeros(len(words) + 1, np.int64)
            np.add.at(steps, first[row] + start + period, 1)
            np.add.at(steps, first[row] + start + length, -1)
            kept = np.cumsum(steps[:-1]) == 0
            left = []
            for i, body in enumerate(table[text].to_pylist()):
                if body is not None:
                    parts = body.encode().split()
                    own = kept[first[i]:ends[i]]
                    if not own.all():
                        parts = [parts[k] for k in np.flatnonzero(own).tolist()]
                    body = b" ".join(parts).decode()
                left.append(body)
            spans = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)],
                                               ["start", "length", "period"])
            edges = np.searchsorted(row, np.arange(len(table) + 1)).astype(np.int32)
            yield from pa.table({c: table[c] for c in names} | {
                "run_spans": pa.ListArray.from_arrays(pa.array(edges), spans),
                "run_collapsed": pa.array(left, pa.string())}).to_batches()

    schema = docs.withColumns({"run_spans": F.lit(None).cast(SPANS), "run_collapsed": F.lit(None).cast("string")}).schema
    return docs.mapInArrow(run, schema)
