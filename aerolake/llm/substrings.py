"""Removal of long passages that occur more than once in a corpus.

Texts are recompressed: a word's hash is its first name; a run of one word gets
a name of its own, then, round after round, neighbours whose names fall on
opposite sides of a fixed split are joined and named anew.  A name depends only
on what it stands for, so equal passages are cut and named alike except near
their ends, whatever surrounds them.

A window of words can only occur twice if every name wholly inside it, as far
from its ends as context can reach, occurs twice.  One exchange over the corpus
finds the names that do; the few windows left are then compared exactly by the
hash of all their words in a second exchange.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.exchange import (SENT, chunked, key_ranges, key_set, member, sent, shared_keys, unpack,
                                   with_answers)
from aerolake.llm.words import Words, mix, powers, window_hashes

ROUNDS = 5


class Parse:
    """Names of a batch of texts after all rounds, and each window's dependable names."""

    def __init__(self, words: Words, size: int):
        names, row = words.hash, words.row
        n = max(len(names) - size + 1, 0)
        left, right = np.arange(n), np.arange(n) + size
        if n:
            # Runs first: a window's outer runs may go on outside it, so they don't count.
            new = np.ones(len(names), bool)
            new[1:] = (names[1:] != names[:-1]) | (row[1:] != row[:-1])
            run, at = np.cumsum(new) - 1, np.flatnonzero(new)
            left, right = run[left] + 1, run[right - 1]
            times = np.diff(np.append(at, len(names))).astype(np.uint64)
            names, row = mix(names[at] + (times - np.uint64(1)) * powers(2)[1]), row[at]
        for turn in range(ROUNDS if n else 0):
            side = (names >> np.uint64(turn + 7)) & np.uint64(1) == 1
            joined = np.zeros(len(names), bool)
            joined[1:] = side[1:] & ~side[:-1] & (row[1:] == row[:-1])
            place = np.cumsum(~joined) - 1
            last = len(names) - 1
            # An outer name may be joined to one outside the window; then its neighbour is the first to count.
            left = np.minimum(left + side[np.minimum(left, last)], last + 1)
            right = np.maximum(right - ~side[np.maximum(right - 1, 0)], 0)
            place = np.append(place, place[-1] + 1)
            left, right = place[left], np.where(right > 0, place[right - 1] + 1, 0)
            first = np.flatnonzero(~joined)
            double = np.zeros(len(first), bool)
            double[:-1] = joined[first[:-1] + 1]
            double[-1] = first[-1] < last
            fresh = names[first].copy()
            fresh[double] = mix(fresh[double] * powers(3)[2] + names[first[double] + 1] + np.uint64(turn + 1))
            names, row = fresh, row[first]
        self.names, self.left, self.right = names, left, right

    def candidates(self, shared: np.ndarray) -> np.ndarray:
        """Windows whose dependable names all occur more than once; those without any stay in."""
        lone = np.concatenate([[0], np.cumsum(~member(self.names, shared))])
        return (self.right <= self.left) | (lone[np.maximum(self.right, self.left)] == lone[self.left])


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every window's hash, and whether it lies in one text."""
    hashes = window_hashes(words.hash, size)
    return hashes, words.row[:len(hashes)] == words.row[size - 1:] if len(hashes) else np.zeros(0, bool)


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(values, return_counts=True)
    return keys, np.minimum(counts, 2)


def drop_repeats(docs: DataFrame, size: int = 35) -> DataFrame:
    """Documents without the words of repeated passages.

    A word goes if it lies in a window of ``size`` consecutive words whose word
    sequence also starts anywhere else in the corpus, the same document
    included.  Every copy goes, none is kept.  Windows are judged on the input.

    Takes any table with a ``text`` column and returns its columns, with
    ``text`` holding the kept words joined by single spaces where any word
    went and the text as it was otherwise, plus ``repeat_words`` and
    ``repeat_removed`` (words before, words removed), and ``repeat_sha256``
    (of the kept words joined by single spaces).  These three replace input columns of the same name.
    A null text has no words and stays null.
    """
    docs = docs.drop("repeat_words", "repeat_removed", "repeat_sha256")
    chunks = chunked(docs)
    ranges = key_ranges(chunks, 0.06)

    def name(batches):
        for batch in batches:
            for chunk, body in zip(batch["chunk"].to_pylist(), batch["body"]):
                parse = Parse(Words(unpack(body.as_buffer())["text"]), size)
                yield sent(chunk, *_counted(parse.names), ranges)

    def compare(chunk: int, table: pa.Table, back: pa.Table) -> pa.Table:
        words = Words(table["text"])
        hashes, whole = _windows(words, size)
        likely = whole & Parse(words, size).candidates(key_set(back)) if len(hashes) else whole
        return pa.Table.from_batches([sent(chunk, *_counted(hashes[likely]), ranges)])

    names = list(docs.columns)

    def cut(chunk: int, table: pa.Table, back: pa.Table) -> pa.Table:
        words = Words(table["text"])
        hashes, whole = _windows(words, size)
        repeated = whole & member(hashes, key_set(back))
        steps = np.zeros(len(words) + 1, np.int64)
        steps[:len(repeated)] += repeated
        steps[size:size + len(repeated)] -= repeated
        gone = np.cumsum(steps[:-1]) > 0
        removed = np.bincount(words.row[gone], minlength=len(table))
        ends = np.cumsum(words.counts)
        texts, digests = [], []
        for i, text in enumerate(table["text"].to_pylist()):
            kept = (text or "").encode().split()
            if removed[i]:
                kept = compress(kept, ~gone[ends[i] - words.counts[i]:ends[i]])
            kept = b" ".join(kept)
            digests.append(hashlib.sha256(kept).hexdigest())
            texts.append(kept.decode() if removed[i] else text)
        out = {c: table[c] for c in names} | {"text": pa.array(texts, pa.string())}
        return pa.table(out | {"repeat_words": pa.array(words.counts, pa.int64()),
                               "repeat_removed": pa.array(removed, pa.int64()),
                               "repeat_sha256": pa.array(digests, pa.string())})

    shared = shared_keys(chunks.select("chunk", "body").mapInArrow(name, SENT))
    repeats = shared_keys(with_answers(chunks, shared, compare, SENT))
    schema = docs.withColumns({"repeat_words": F.lit(0).cast("long"), "repeat_removed": F.lit(0).cast("long"),
                               "repeat_sha256": F.lit("")}).schema
    return with_answers(chunks, repeats, cut, schema)
