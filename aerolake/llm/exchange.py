"""Corpus-wide totals for keys that are met in many documents.

Documents travel in compressed chunks of a few megabytes.  A chunk sends each
of its distinct 64-bit keys once, with the amounts it adds; keys are dealt out
by range, a range's task sums them, and every chunk gets back what it asked
for.  A key that occurs in a third of all rows costs one entry per chunk, so no
task ever holds a hot key's rows, and tasks exchange arrays instead of a row
per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.storage import shuffle_partitions, stored

CHUNK_BYTES = 4 << 20
KEYS_PER_RANGE = 1 << 21
SENT = "chunk long, part int, n long, keys binary, adds binary"


def pack(table: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write(table)
    return sink.getvalue().to_pybytes()


def unpack(body: bytes) -> pa.Table:
    return pa.ipc.open_stream(body).read_all()


def groups_of(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of about ``limit`` text bytes or list entries, at least a row each."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        text = batch.column(batch.schema.get_field_index(column))
        measure = pa.compute.list_value_length if pa.types.is_list(text.type) else pa.compute.binary_length
        lengths = measure(text).fill_null(0).to_numpy(zero_copy_only=False)
        ends, begin = np.cumsum(lengths), 0
        while begin < len(batch):
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + limit - size, side="right")))
            held.append(batch.slice(begin, end - begin))
            size += int(ends[end - 1] - before)
            begin = end
            if size >= limit or begin < len(batch):
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def chunked(docs: DataFrame, text: str = "text", limit: int = CHUNK_BYTES) -> DataFrame:
    """Documents as stored chunks: ``chunk`` (a number), ``size`` (text bytes) and ``body``."""

    def cut(batches):
        task = TaskContext.get().partitionId()
        for i, table in enumerate(groups_of(batches, text, limit)):
            size = pa.compute.sum(pa.compute.binary_length(table[text])).as_py() or 0
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array([(task << 32) + i], pa.int64()), "size": pa.array([size], pa.int64()),
                "body": pa.array([pack(table.combine_chunks())], pa.binary())})

    return stored(docs.mapInArrow(cut, "chunk long, size long, body binary"), "chunks")


def key_ranges(chunks: DataFrame, keys_per_byte: float) -> int:
    """How many key ranges keep a range's keys near ``KEYS_PER_RANGE``, whatever the corpus size."""
    size = chunks.agg(F.sum("size")).first()[0] or 0
    return max(shuffle_partitions(chunks.sparkSession), int(size * keys_per_byte) // KEYS_PER_RANGE + 1)


def squeezed(numbers: np.ndarray) -> bytes:
    """Unsigned 64-bit numbers as compressed byte planes: the upper planes of small ones are all zero."""
    planes = np.ascontiguousarray(numbers.astype(np.uint64, copy=False).reshape(-1, 1).view(np.uint8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def restored(body) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(body), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def narrowed(keys: np.ndarray) -> bytes:
    """Sorted keys by their differences."""
    return squeezed(np.diff(keys, prepend=np.uint64(0)))


def widened(body) -> np.ndarray:
    return np.cumsum(restored(body), dtype=np.uint64)


def sent(chunk: int, keys: np.ndarray, adds: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Rows that send a chunk's sorted distinct keys to their ranges; ``adds`` has a row per amount."""
    adds = np.atleast_2d(adds)
    part = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    edges = np.searchsorted(part, np.arange(ranges + 1, dtype=np.uint64))
    cuts = [(p, edges[p], edges[p + 1]) for p in range(ranges) if edges[p + 1] > edges[p]]
    return pa.RecordBatch.from_pydict({
        "chunk": pa.array([chunk] * len(cuts), pa.int64()), "part": pa.array([p for p, _, _ in cuts], pa.int32()),
        "n": pa.array([b - a for _, a, b in cuts], pa.int64()),
        "keys": pa.array([narrowed(keys[a:b]) for _, a, b in cuts], pa.binary()),
        "adds": pa.array([squeezed(adds[:, a:b]) for _, a, b in cuts], pa.binary())})


def _gathered(table: pa.Table):
    """A range's keys in order: (table by chunk, lengths, sort order, first of each run, amounts)."""
    table = table.sort_by("chunk")
    n = table["n"].to_numpy()
    keys = np.concatenate([widened(x.as_buffer()) for x in table["keys"]])
    adds = np.concatenate([restored(x.as_buffer()).reshape(-1, k)
                           for x, k in zip(table["adds"], n)], axis=1)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    head = np.ones(len(keys), bool)
    head[1:] = ordered[1:] != ordered[:-1]
    return table, n, order, ordered, head, adds


def totals(rows: DataFrame) -> DataFrame:
    """Per chunk and range, the corpus totals of the keys it sent, in the order it sent them.

    ``adds`` holds one row of unsigned 64-bit totals per amount, and a last
    row that is 1 where this chunk is the first of those that sent the key.
    """

    def add_up(table: pa.Table) -> pa.Table:
        table, n, order, _, head, adds = _gathered(table)
        at, run = np.flatnonzero(head), np.cumsum(head) - 1
        out = np.zeros((len(adds) + 1, len(order)), np.uint64)
        for i, row in enumerate(adds):
            out[i, order] = np.add.reduceat(row[order], at)[run]
        out[-1, order] = head
        ends = np.cumsum(n)
        return pa.table({"chunk": table["chunk"], "part": table["part"], "n": table["n"],
                         "adds": pa.array([squeezed(out[:, e - k:e]) for e, k in zip(ends, n)], pa.binary())})

    return rows.groupBy("part").applyInArrow(add_up, "chunk long, part int, n long, adds binary")


def answer(table: pa.Table) -> np.ndarray:
    """All totals that came back to a chunk, lined up with its sorted keys."""
    table = table.sort_by("part")
    return np.concatenate([restored(x.as_buffer()).reshape(-1, n)
                           for x, n in zip(table["adds"], table["n"].to_pylist())], axis=1)


def shared_keys(rows: DataFrame) -> DataFrame:
    """Per chunk and range, those of the sent keys whose corpus total is two or more."""

    def keep(table: pa.Table) -> pa.Table:
        table, n, order, ordered, head, adds = _gathered(table)
        at, run = np.flatnonzero(head), np.cumsum(head) - 1
        shared = np.empty(len(order), bool)
        shared[order] = (np.add.reduceat(adds[0][order], at) > 1)[run]
        keys = np.empty_like(ordered)
        keys[order] = ordered
        ends = np.cumsum(n)
        found = [keys[e - k:e][shared[e - k:e]] for e, k in zip(ends, n)]
        some = pa.array([len(x) > 0 for x in found])
        return pa.table({"chunk": table["chunk"], "part": table["part"],
                         "keys": pa.array([narrowed(x) for x in found], pa.binary())}).filter(some)

    return rows.groupBy("part").applyInArrow(keep, "chunk long, part int, keys binary")


def key_set(table: pa.Table) -> np.ndarray:
    """The sorted keys that came back to a chunk."""
    table = table.sort_by("part")
    return np.concatenate([np.empty(0, np.uint64), *(widened(x.as_buffer()) for x in table["keys"])])


def with_answers(chunks: DataFrame, answers: DataFrame, work: Callable[[int, pa.Table, pa.Table], pa.Table],
                 schema: str) -> DataFrame:
    """Run ``work(chunk, documents, answers)`` on every chunk and what came back to it."""

    def run(key, chunk: pa.Table, back: pa.Table) -> pa.Table:
        return work(key[0].as_py(), unpack(chunk["body"][0].as_buffer()), back)

    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(run, schema)


def member(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which values are among the sorted keys."""
    if not len(keys):
        return np.zeros(len(values), bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values
