"""Removal of lines that follow a template found in many documents.

Lines are parsed by a tree of fixed depth: the number of tokens, then the first
tokens, lead to a leaf.  Tokens with digits count as variable fields from the
start.  Of the tokens after the first, one that enough documents have in the same
place under the same leaf is a constant part of a template; any other is a variable
field.  A line follows a recurring template if at least half of these tokens are
constant.  Lines that are equal word for word need no template.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.exchange import SENT, answer, chunked, key_ranges, sent, totals, unpack, with_answers
from aerolake.llm.storage import stored
from aerolake.llm.words import Words, mix, powers, text_bytes

LEADING = 3
FIELD = np.uint64(0x5851F42D4C957F2D)
NEWLINE = 10


class Lines:
    """The template tree's nodes for every line with words in a batch of texts.

    ``leaf``, ``whole``, ``size``, ``line`` and ``row`` hold each such line's leaf,
    name of all its words, number of tokens, place among all lines, and text.  ``token`` names the tokens after the
    first ones by leaf, position and word; ``at`` is the index of the line that each
    is in.  ``first_line`` is each text's first line.
    """

    def __init__(self, column):
        data, edges = text_bytes(column)
        words = Words(column)
        breaks = np.concatenate([[0], np.cumsum(data == NEWLINE)])
        digits = np.concatenate([[0], np.cumsum((data >= 48) & (data < 58))])
        self.first_line = breaks[edges[:-1]] + np.arange(len(edges) - 1)
        self.count = breaks[edges[1:]] - breaks[edges[:-1]] + 1
        line = breaks[words.start] + words.row
        begin = np.flatnonzero(np.diff(line, prepend=-1))
        self.size = np.diff(np.append(begin, len(line)))
        self.line, self.row = line[begin], words.row[begin]
        self.leaf = self.whole = self.token = np.empty(0, np.uint64)
        self.at = np.empty(0, np.int64)
        if not len(line):
            return
        place = np.arange(len(line)) - np.repeat(begin, self.size)
        weight = powers(int(self.size.max()) + 2)
        token = np.where(digits[words.start + words.length] > digits[words.start], FIELD, words.hash)
        token = mix(token + weight[place + 1])
        self.whole = mix(np.add.reduceat(mix(words.hash + weight[place + 1]), begin) ^ FIELD)
        first = place < LEADING
        self.leaf = mix(np.add.reduceat(np.where(first, token, np.uint64(0)), begin) + self.size.astype(np.uint64))
        self.at = np.repeat(np.arange(len(begin)), self.size)[~first]
        self.token = mix(token[~first] + self.leaf[self.at] * weight[1])


def _line_keys(found: Lines) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([found.leaf, found.whole]), np.concatenate([found.row, found.row])


def _ask(chunk: int, key: np.ndarray, row: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Send each distinct key with the number of a chunk's documents that have it."""
    keys, place = np.unique(key, return_inverse=True)
    each = np.unique(place * (1 << 32) + row)
    return sent(chunk, keys, np.bincount(each >> 32, minlength=len(keys)), ranges)


def _told(key: np.ndarray, row: np.ndarray, back: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For each key, how many documents have it, and whether this one is the first."""
    if not len(key):
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    _, first, place = np.unique(key, return_index=True, return_inverse=True)
    count, own = answer(back)
    return count[place], (own[place] == 1) & (row[first[place]] == row)


def drop_templates(docs: DataFrame, min_docs: int = 10, min_copies: int | None = None) -> DataFrame:
    """Documents without the lines whose template recurs in ``min_docs`` documents or more.

    Lines that ``min_copies`` documents or more have word for word also go, from all
    but the first of these; without it, they only go if they follow a template.

    The first document with a constant part of a template keeps its line, so of
    what a template's lines have in common, the corpus keeps one copy.  Takes any table with
    a ``text`` column and returns its columns, with dropped lines taken out of
    ``text``, and ``line_count`` and ``line_dropped`` (lines before, lines
    dropped; these replace input columns of the same name).  Lines end at line
    feeds; those without words always stay.  A null text stays null and has no
    lines.  Repeated rows count as documents of their own.
    """
    docs = docs.drop("line_count", "line_dropped")
    chunks = chunked(docs)
    ranges, token_ranges = key_ranges(chunks, 0.04), key_ranges(chunks, 0.2)

    def ask(batches):
        for batch in batches:
            for chunk, body in zip(batch["chunk"].to_pylist(), batch["body"]):
                found = Lines(unpack(body.as_buffer())["text"])
                yield _ask(chunk, *_line_keys(found), ranges)

    def ask_tokens(chunk: int, table: pa.Table, back: pa.Table) -> pa.Table:
        found = Lines(table["text"])
        asks = (_told(*_line_keys(found), back)[0] >= min_docs)[found.at]
        return pa.Table.from_batches([_ask(chunk, found.token[asks], found.row[found.at[asks]], token_ranges)])

    names = list(docs.columns)

    def cut(chunk: int, table: pa.Table, back: pa.Table) -> pa.Table:
        found = Lines(table["text"])
        of_lines = pa.compute.less(back["part"], ranges)
        (count, copies), (newest, original) = (
            np.split(x, 2) for x in _told(*_line_keys(found), back.filter(of_lines)))
        follows = count >= min_docs
        asked = follows[found.at]
        at = found.at[asked]
        count, first = _told(found.token[asked], found.row[at], back.filter(pa.compute.invert(of_lines)))
        constant = count >= min_docs
        follows &= 2 * np.bincount(at[constant], minlength=len(follows)) >= found.size - LEADING
        # A line stays where a constant part of it, or its leaf if it has no more, is met for the first time.
        newest &= found.size <= LEADING
        newest[at[constant & first]] = True
        drop = np.zeros(int(found.count.sum()), bool)
        drop[found.line[follows & ~newest]] = True
        if min_copies is not None:
            drop[found.line[(copies >= min_copies) & ~original]] = True
        ends = np.concatenate([[0], np.cumsum(drop)])
        dropped = ends[found.first_line + found.count] - ends[found.first_line]
        texts = table["text"].to_pylist()
        for i in np.flatnonzero(dropped).tolist():
            a = found.first_line[i]
            texts[i] = "\n".join(x for x, gone in zip(texts[i].split("\n"), drop[a:a + found.count[i]].tolist()) if not gone)
        lines = np.where(table["text"].is_valid().to_numpy(), found.count, 0)
        return pa.table({c: table[c] for c in names} | {
            "text": pa.array(texts, pa.string()), "line_count": pa.array(lines, pa.int64()),
            "line_dropped": pa.array(dropped, pa.int64())})

    # Only lines under a common leaf can follow a template, so only their tokens are counted.
    lines = stored(totals(chunks.select("chunk", "body").mapInArrow(ask, SENT)), "line-counts")
    tokens = totals(with_answers(chunks, lines, ask_tokens, SENT)).withColumn("part", F.col("part") + ranges)
    schema = docs.withColumns({"line_count": F.lit(0).cast("long"), "line_dropped": F.lit(0).cast("long")}).schema
    return with_answers(chunks, lines.union(tokens), cut, schema)
