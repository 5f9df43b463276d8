"""Near-duplicate texts by SimHash, found with the generalised pigeonhole principle.

A text's fingerprint has a bit set where more than half of its shingles' hashes
have it.  To find fingerprints that differ in at most ``distance`` bits, the 64
bits are cut into parts.  If a pair's differences were spread so that every
part i had more than t[i], there would be at least sum(t[i] + 1) of them; so
with thresholds that sum to ``distance - parts + 1``, one part at least differs
in t[i] bits or fewer.  A threshold of -1 leaves a part out.

Bits that tend to agree share a part, so that the skew is in few parts, and
every fingerprint gets the thresholds that promise the fewest candidates: large
ones where its bits are rare, none where they are common.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.components import components
from aerolake.llm.storage import stored

PARTS = 4
SAMPLE = 1 << 15
CROWD = 1 << 14
SMALL = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The text's SimHash as a signed 64-bit number; texts without words have 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(len(words) - shingle + 1, 1)
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends[-n:].tolist())], np.uint64)
    sums = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        sums += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(np.packbits(sums * 2 > n, bitorder="little").view(np.int64)[0])


class Parts:
    """How the bits are cut, and what a probe of each part is expected to meet."""

    def __init__(self, sample: np.ndarray, total: int, distance: int, parts: int = PARTS):
        self.distance, self.parts = distance, parts
        bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
        bits -= bits.mean(axis=0) if len(bits) else 0
        spread = np.sqrt((bits ** 2).sum(axis=0)) + 1e-9
        alike = np.abs(bits.T @ bits) / np.outer(spread, spread)
        free, self.bits = set(range(64)), []
        for i in range(parts):
            own = [max(free, key=lambda x: (alike[x, list(free)].sum(), -x))]
            free.discard(own[0])
            while len(own) < len(range(i, 64, parts)):
                own.append(max(free, key=lambda x: (alike[x, own].sum(), -x)))
                free.discard(own[-1])
            self.bits.append(np.array(sorted(own), np.uint64))
        scale = total / max(len(sample), 1)
        self.near = []  # by part and threshold: fingerprints expected within it of each value
        for own, values in zip(self.bits, self.values(sample)):
            exact = np.zeros((distance + 1, 1 << len(own)))
            exact[0] = np.bincount(values, minlength=1 << len(own)) * scale + total / (1 << len(own))
            at = np.arange(1 << len(own))
            for bit in range(len(own)):
                exact[1:] += exact[:-1, at ^ (1 << bit)]
            self.near.append(np.cumsum(exact, axis=0))

    def values(self, prints: np.ndarray) -> list[np.ndarray]:
        prints = prints.view(np.uint64)
        return [sum(((prints >> b) & np.uint64(1)).astype(np.int64) << i for i, b in enumerate(own)) for own in self.bits]

    def thresholds(self, values: list[np.ndarray]) -> np.ndarray:
        """Per part and fingerprint, the thresholds with the fewest expected candidates and probes."""
        n, most = len(values[0]), self.distance + 1
        best, choice = np.full((most + 1, n), np.inf), []
        best[0] = 0
        for own, near, value in zip(self.bits, self.near, values):
            # One more than the threshold is spent on each part; together they must spend distance + 1.
            probes = np.cumsum([1.0, *(len(list(combinations(range(len(own)), k))) for k in range(1, most))])
            cost = np.vstack([np.zeros(n), near[:, value] + 4 * probes[:, None]])
            options = np.stack([[best[s - k] + cost[k] if k <= s else np.full(n, np.inf) for k in range(most + 1)]
                                for s in range(most + 1)])
            choice.append(options.argmin(axis=1))
            best = options.min(axis=1)
        spent, left = np.empty((self.parts, n), np.int64), np.full(n, most)
        for i in reversed(range(self.parts)):
            spent[i] = choice[i][left, np.arange(n)]
            left = left - spent[i]
        return spent - 1

    def rows(self, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Each fingerprint under its value in every part, and as a probe under the values near it.

        A crowded value is split: all that have it are listed in each piece, and each probe asks in one.
        """
        values = self.values(prints)
        limits = self.thresholds(values)
        own = (prints.view(np.uint64) % np.uint64(1 << 20)).astype(np.int64)
        for i, (value, limit) in enumerate(zip(values, limits)):
            pieces = (self.near[i][0] // CROWD).astype(np.int64) + 1
            key = lambda v, piece: ((i << 32 | v) << 20) + piece
            count = pieces[value]
            at = np.repeat(np.arange(len(prints)), count)
            piece = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
            yield _rows(key(value[at], piece), prints[at], (limit[at] >= 0) & (piece == own[at] % count[at]))
            for k in range(1, self.distance + 1):
                asks = np.flatnonzero(limit >= k)
                for flip in combinations(range(len(self.bits[i])), k) if len(asks) else ():
                    v = value[asks] ^ sum(1 << b for b in flip)
                    yield _rows(key(v, own[asks] % pieces[v]), prints[asks], np.ones(len(asks), bool))


def _rows(key, prints, asks) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"key": key, "print": prints, "asks": asks})


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sorted rows regrouped so that no key is cut in two."""
    held = None
    for batch in batches:
        part = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        held = part if held is None else [np.concatenate(x) for x in zip(held, part)]
        cut = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
        if cut:
            yield tuple(x[:cut] for x in held)
            held = [x[cut:] for x in held]
    if held is not None:
        yield tuple(held)


def _links(key: np.ndarray, prints: np.ndarray, asks: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified pairs under the same key; of a crowded key, enough of them to connect what is linked."""
    bits = np.ascontiguousarray(prints).view(np.uint64)
    edges = np.flatnonzero(np.diff(key, prepend=key[:1] - 1, append=key[-1:] + 1))
    sizes = np.diff(edges)
    found = [(prints[:0], prints[:0])]
    at = np.flatnonzero(np.repeat(sizes <= SMALL, sizes))
    for step in range(1, SMALL):
        at = at[at + step < len(key)]
        at = at[key[at] == key[at + step]]
        if not len(at):
            break
        near = (asks[at] | asks[at + step]) & (np.bitwise_count(bits[at] ^ bits[at + step]) <= distance)
        found.append((prints[at[near]], prints[at[near] + step]))
    for begin, size in zip(edges[:-1][sizes > SMALL], sizes[sizes > SMALL]):
        crowd, group = bits[begin:begin + size], np.arange(size)
        for i in np.flatnonzero(asks[begin:begin + size]):
            near = np.flatnonzero(np.bitwise_count(crowd ^ crowd[i]) <= distance)
            groups, first = np.unique(group[near], return_index=True)
            if len(groups) > 1:
                found.append((np.full(len(groups), prints[begin + i]), prints[begin + near[first]]))
                group[np.isin(group, groups)] = groups[0]
    return tuple(np.concatenate(x) for x in zip(*found))


def linked(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs of different fingerprints (column ``print``, all distinct) that connect all within ``distance`` bits."""
    total = prints.count()
    share = min(1.0, SAMPLE / max(total, 1))
    some = prints.where(F.pmod(F.xxhash64("print"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = np.sort(some.toPandas()["print"].to_numpy(np.int64)) if total else np.empty(0, np.int64)
    parts = Parts(sample, total, distance)

    def place(batches):
        for batch in batches:
            yield from parts.rows(batch.column(0).to_numpy())

    def verify(batches):
        for key, own, asks in _whole_keys(batches):
            a, b = _links(key, own, asks, distance)
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    rows = prints.mapInArrow(place, "key long, print long, asks boolean")
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(verify, "a long, b long").where("a != b")


def near_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of ``distance`` differing bits or fewer.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns a
    row per input row: ``doc_id``, ``print`` (the fingerprint as a signed
    number), ``near_group`` (a number that only this group has) and
    ``component_id``, the group's smallest ``doc_id`` (null if none has one).
    Null texts and texts without words have fingerprint zero and are linked
    like any other.
    """

    def take(batches):
        for batch in batches:
            own = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own)], ["doc_id", "print"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    prints = stored(docs.select("doc_id", "text").mapInArrow(take, f"doc_id {kind}, print long"), "prints")
    groups = components(linked(prints.select("print").distinct(), distance))
    found = prints.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "doc_id", "print", F.coalesce("component", "print").alias("near_group"))
    found = stored(found, "groups")
    return found.join(found.groupBy("near_group").agg(F.min("doc_id").alias("component_id")), "near_group").select(
        "doc_id", "print", "near_group", "component_id")
