"""Byte-level BPE over text columns: ids, and texts from ids."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from aerolake.llm.merges import Merges, byte_of_letter, read_ranks
from aerolake.llm.pretokens import REMEMBERED, Memory, encoded


#: Rows decoded at a time; each id takes some tens of bytes meanwhile.
DECODED = 128


@cache
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return read_ranks(lines.read())


@cache
def _replaying(path: str) -> Memory:
    return Memory(Merges(_ranks(path)).encode)


@cache
def byte_level_ids(path: str, most: int = REMEMBERED) -> Memory:
    """Encodes with the vocabulary of a tokenizer file, added tokens left out, so their strings are plain text."""
    tokenizer = Tokenizer.from_file(path)
    special, byte = set(tokenizer.get_added_tokens_decoder()), byte_of_letter()
    ranks = {bytes(byte[c] for c in token): i for token, i in tokenizer.get_vocab().items() if i not in special}
    pieces = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    return Memory(lambda texts: [pieces.encode_ordinary(t) for t in texts], most)


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace a text column by its token ids (array of int; null or empty text: none).

    ``ranks`` is the path of a rank file that every worker can open.  Special
    tokens are never produced.  An input column named ``ids`` is replaced.
    """
    rest = [c for c in docs.columns if c not in (text, ids)]

    def run(batches):
        for table, found, sizes in encoded(batches, text, _replaying(ranks)):
            edges = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(edges), pa.array(found.astype(np.int32)))
            yield from pa.table({c: table[c] for c in rest} | {ids: column}).to_batches()

    schema = docs.selectExpr(*[f"`{c}`" for c in rest], f"array(0) as `{ids}`").schema
    return docs.mapInArrow(run, schema)


def decode_ids(docs: DataFrame, ranks: str, ids: str = "ids", data: str = "data") -> DataFrame:
    """Replace a column of token ids by the bytes they stand for (null: none).

    Bytes rather than text, as a cut list of ids can end inside a character.
    """
    rest = [c for c in docs.columns if c not in (ids, data)]

    def run(batches):
        tokens = sorted(_ranks(ranks).items(), key=lambda x: x[1])
        flat = np.frombuffer(b"".join(t for t, _ in tokens), np.uint8)
        length = np.array([len(t) for t, _ in tokens])
        begin = np.cumsum(length) - length
        place = np.full(tokens[-1][1] + 1, -1)
        place[[i for _, i in tokens]] = np.arange(len(tokens))
        for batch in (b.slice(i, DECODED) for b in batches for i in range(0, len(b), DECODED)):
            lists = batch.column(batch.schema.get_field_index(ids))
            own = place[lists.flatten().to_numpy(zero_copy_only=False)]
            size = length[own]
            ends = np.cumsum(size)
            out = flat[np.repeat(begin[own] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
            counts = pa.compute.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
            edges = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
            column = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(edges), pa.py_buffer(out)])
            yield pa.RecordBatch.from_pydict({c: batch.column(batch.schema.get_field_index(c)) for c in rest} | {data: column})

    schema = docs.selectExpr(*[f"`{c}`" for c in rest], f"X'' as `{data}`").schema
    return docs.mapInArrow(run, schema)


def token_pieces(docs: DataFrame, tokenizer: str, most: int = 2048, end: int = 0) -> DataFrame:
    """Texts as pieces of at most ``most`` ids, each text followed by the id ``end``.

    Only longer texts are cut; all their pieces are full but the first, which
    takes what is left.  Returns ``doc_id``, ``piece`` (from 0), ``start`` (the
    text's ids before it), ``length`` and ``ids`` (little-endian unsigned
    32-bit numbers).  A null text counts as empty and has the end alone.
    """

    def run(batches):
        for table, found, sizes in encoded(batches, "text", byte_level_ids(tokenizer)):
            ends = np.cumsum(sizes)
            flat = np.insert(found, ends, end).astype("<u4")
            sizes = sizes + 1
            pieces = -(-sizes // most)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = sizes - (pieces - 1) * most
            start = np.where(piece == 0, 0, first[doc] + (piece - 1) * most)
            length = np.where(piece == 0, first[doc], most)
            edges = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
            ids = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(edges), pa.py_buffer(flat)])
            yield from pa.table({"doc_id": table["doc_id"].take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
                                 "start": start, "length": length, "ids": ids}).to_batches()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary")
