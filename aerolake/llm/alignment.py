"""Which tokens of two tokenizers cover the same characters.

Both tokenizers cut the same bytes, so merging the two lists of token ends tells
all that is needed: tokens that are current at the same time overlap, and an end
in both lists closes a group.  The merge is divided into pieces of equal work: a
binary search on each diagonal finds how many ends of either list come before it,
whatever their lengths.  The pieces don't depend on each other and advance side
by side, a step at a time; read in order, they are the whole merge.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolake.llm.exchange import groups_of, pack, unpack
from aerolake.llm.merges import byte_of_letter
from aerolake.llm.pretokens import Memory, Pieces
from aerolake.llm.storage import stored
from aerolake.llm.tokens import byte_level_ids
from aerolake.llm.words import run_hashes

WORK = 256
#: Text aligned at a time, and links counted together before they leave a task.
BATCH_BYTES, CHUNK_LINKS = 1 << 19, 1 << 19
#: Words of either tokenizer that a worker remembers; two vocabularies share its memory.
WORDS = 1 << 19
GAP = 0x110000


def diagonals(a: np.ndarray, b: np.ndarray, work: int) -> np.ndarray:
    """How many values of ``a`` are among the first 0, ``work``, 2 ``work``, ... of both sorted lists; ties: ``a`` first."""
    d = np.arange(0, len(a) + len(b), work)
    low, high = np.maximum(d - len(b), 0), np.minimum(d, len(a))
    while (open_ := low < high).any():
        mid = (low + high) // 2
        early = open_ & (a[np.minimum(mid, len(a) - 1)] <= b[np.clip(d - 1 - mid, 0, len(b) - 1)])
        low, high = np.where(early, mid + 1, low), np.where(open_ & ~early, mid, high)
    return low


def merged_ends(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge two sorted lists of ends: before each step, the current place in both, and whether the step closes a group.

    Both lists must end with the same value.
    """
    n = len(a) + len(b)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    i = diagonals(a, b, work)
    j = np.arange(0, n, work) - i
    past = np.full(work + 1, np.iinfo(np.int64).max)
    left, right = np.concatenate([a, past]), np.concatenate([b, past])
    at_a, at_b = np.empty((work, len(i)), np.int64), np.empty((work, len(i)), np.int64)
    for step in range(work):
        at_a[step], at_b[step] = i, j
        first = left[i] <= right[j]
        i, j = i + first, j + ~first
    at_a, at_b = at_a.T.ravel()[:n], at_b.T.ravel()[:n]
    return at_a, at_b, (at_a > 0) & (left[at_a - 1] == right[at_b])


class SpaceLed(Pieces):
    """Texts cut before every run of spaces; each must begin with a space."""

    def __init__(self, texts: list[str]):
        gap = np.uint32(GAP).tobytes()
        self.chars = chars = np.frombuffer(gap.join([b"", *(t.encode("utf-32-le") for t in texts), b""]), np.uint32)
        edge, space = chars == GAP, chars == 32
        start = edge.copy()
        start[1:] |= space[1:] & ~space[:-1]
        at = np.flatnonzero(start)
        real = ~edge[at]
        self.start, self.length = at[real], np.diff(np.append(at, len(chars)))[real]
        self.counts = np.bincount(np.cumsum(~real)[real] - 1, minlength=len(texts))
        self.hash = run_hashes(chars[~edge], self.length)


@cache
def _byte_level(path: str) -> np.ndarray:
    """Length in bytes of every token of a byte-level tokenizer file."""
    byte, vocabulary = byte_of_letter(), Tokenizer.from_file(path).get_vocab()
    size = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, i in vocabulary.items():
        size[i] = len(token) if all(c in byte for c in token) else len(token.encode())
    return size


class PieceModel:
    """A piece model whose pieces never reach over a space into the next word, so that words are encoded once."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError(f"{path} has pieces with a space after other characters")
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(pieces)]
        self.length = np.array([len(b) for b in self.bytes])
        self.space = self.model.piece_to_id("▁")
        self.memory = Memory(self._encode, WORDS)

    def _encode(self, words: list[str]) -> list[list[int]]:
        """Ids of words with their leading spaces; the model puts a space first by itself. An unusable word has id 0 alone."""
        found = []
        for word, ids in zip(words, self.model.encode([w[1:] for w in words], num_threads=1)):
            ids = ids or [self.space]
            exact = b"".join([self.bytes[i] for i in ids]) == word.encode()
            found.append(ids if exact else [0])
        return found


@cache
def _piece_model(path: str) -> PieceModel:
    return PieceModel(path)


@cache
def _labels(size: int, ends: str) -> np.ndarray:
    """Every id as text, followed by the first of ``ends`` (in the upper half: the second), padded with zero bytes."""
    return np.array([f"{i}{end}".encode() for end in ends for i in range(size)])


def _ids(texts: list[str], pieces: type[Pieces], memory: Memory) -> tuple[np.ndarray, np.ndarray]:
    """All ids of some texts and how many each has."""
    cut = pieces(texts)
    memory.learn([cut])
    return memory.look_up(cut)


def _linked(a: np.ndarray, b: np.ndarray, doc: np.ndarray, rows: int) -> pa.ListArray:
    """Per text, its pairs of overlapping tokens in order of their ids."""
    pair = a << 32 | b
    pair = pair[np.lexsort((pair, doc))]
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(rows + 1)), pa.int32()), pa.array(pair))


def align_tokens(docs: DataFrame, tokenizer: str, model: str, text: str = "text") -> DataFrame:
    """Tokenize texts twice and tell which tokens belong together.

    ``tokenizer`` is the path of a byte-level tokenizer file (A), ``model`` that
    of a piece model (B); every worker must be able to open them.  A space is put
    before each text, as B does by itself.  The text column is replaced by

    * ``tokens_a``, ``tokens_b``: how many tokens either has;
    * ``token_groups``: ids in order, as ``a1,a2|b1;a3|b2,b3``; a group ends where tokens of both end;
    * ``token_links``: an entry a * 2**32 + b for every pair of overlapping tokens, in ascending order.

    Null and empty texts, and those that B doesn't give back byte for byte, have
    no tokens.  Input columns of the new names are replaced.  Rows are handled
    one by one, whatever their ids.
    """
    docs = docs.drop("tokens_a", "tokens_b", "token_groups", "token_links")
    rest = [c for c in docs.columns if c != text]

    def run(batches):
        pieces, library = _piece_model(model), byte_level_ids(tokenizer, WORDS)
        size_a, size_b = _byte_level(tokenizer), pieces.length
        for table in groups_of(batches, text, BATCH_BYTES):
            texts = [" " + t if t else "" for t in table[text].to_pylist()]
            texts = ["" if "▁" in t else t for t in texts]
            b, n_b = _ids(texts, SpaceLed, pieces.memory)
            doc = np.repeat(np.arange(len(texts)), n_b)
            wrong = np.zeros(len(texts), bool)
            wrong[doc[b == 0]] = True
            b, n_b = b[~wrong[doc]].astype(np.int64), np.where(wrong, 0, n_b)
            a, n_a = _ids(["" if w else t for w, t in zip(wrong, texts)], Pieces, library)
            a = a.astype(np.int64)
            at_a, at_b, closes = merged_ends(np.cumsum(size_a[a]), np.cumsum(size_b[b]))
            doc = np.repeat(np.arange(len(texts)), n_a)
            links = _linked(a[at_a[~closes]], b[at_b[~closes]], doc[at_a[~closes]], len(texts))
            # Where the groups end in both lists, and so where each token stands in the joint text.
            end_a, end_b = at_a[closes], at_b[closes] + 1
            label = np.empty(len(a) + len(b), f"S{len(str(max(len(size_a), len(size_b)))) + 1}")
            last = np.zeros(len(a), np.int64)
            last[end_a - 1] = len(size_a)
            before = np.repeat(np.append(0, end_b[:-1])[:len(end_b)], np.diff(end_a, prepend=0))
            label[np.arange(len(a)) + before] = _labels(len(size_a), ",|")[a + last]
            last = np.zeros(len(b), np.int64)
            last[end_b - 1] = len(size_b)
            label[np.arange(len(b)) + np.repeat(end_a, np.diff(end_b, prepend=0))] = _labels(len(size_b), ",;")[b + last]
            ends = np.cumsum(n_a + n_b).tolist()
            groups = [label[i:j].tobytes().replace(b"\0", b"")[:-1].decode() for i, j in zip([0, *ends], ends)]
            yield from pa.table({c: table[c] for c in rest} | {
                "tokens_a": pa.array(n_a, pa.int64()), "tokens_b": pa.array(n_b, pa.int64()),
                "token_groups": pa.array(groups, pa.string()), "token_links": links}).to_batches()

    schema = docs.select(*rest, F.lit(0).cast("long").alias("tokens_a"), F.lit(0).cast("long").alias("tokens_b"),
                         F.lit("").alias("token_groups"), F.array(F.lit(0).cast("long")).alias("token_links")).schema
    return docs.mapInArrow(run, schema)


def _counted(table: pa.Table, links: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per link its text and its pair's number; the distinct pairs, and how many texts have each."""
    column = table[links].combine_chunks()
    sizes = pa.compute.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    doc, pair = np.repeat(np.arange(len(table)), sizes), column.flatten().to_numpy()
    pairs, own = np.unique(pair, return_inverse=True)
    first = np.ones(len(pair), bool)
    first[1:] = (pair[1:] != pair[:-1]) | (doc[1:] != doc[:-1])
    return doc, own, pairs, np.bincount(own[first], minlength=len(pairs))


def count_links(docs: DataFrame, links: str = "token_links") -> DataFrame:
    """Judge every text's token pairs by how many texts of the whole table have them.

    ``links`` holds each text's pairs in ascending order, as ``align_tokens`` gives them.
    It is replaced by ``link_sum``, the number of texts summed over all links,
    and ``link_best``, how many links have the highest number among the pairs with
    the same token A (ties included).  Null or empty lists give zeros.

    A task adds up the pairs of about half a million links before it sends them on, and
    gets each of these pairs back once; no pair's texts meet in one place.
    """
    # Stored first, so that the workers that made the links are done before these are counted.
    docs = stored(docs.drop("link_sum", "link_best"), "token-links")
    rest = [c for c in docs.columns if c != links]

    def gather(batches):
        for table in groups_of(batches, links, CHUNK_LINKS):
            _, _, pairs, texts = _counted(table, links)
            table = table.combine_chunks()
            yield pa.RecordBatch.from_pydict({"body": pa.array([pack(table)], pa.binary()),
                                              "pairs": pa.array([pairs], pa.list_(pa.int64())),
                                              "texts": pa.array([texts], pa.list_(pa.int64()))})

    chunks = stored(docs.mapInArrow(gather, "body binary, pairs array<long>, texts array<long>").withColumn(
        "chunk", F.monotonically_increasing_id()), "links")
    asked = chunks.select("chunk", F.explode(F.arrays_zip("pairs", "texts")).alias("p")).select(
        "chunk", F.col("p.pairs").alias("pair"), F.col("p.texts").alias("texts"))
    totals = asked.groupBy("pair").agg(F.sum("texts").alias("total"))
    totals = stored(totals, "link-totals")
    # One row per token of A, so the size of its vocabulary bounds what is broadcast.
    token: Column = F.shiftright("pair", 32)
    best = totals.groupBy(token.alias("a")).agg(F.max("total").alias("most"))
    judged = totals.join(F.broadcast(best), token == F.col("a")).select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    answers = asked.select(F.col("chunk").alias("asker"), "pair").join(judged, "pair")

    def judge(chunk: pa.Table, back: pa.Table) -> pa.Table:
        table = unpack(chunk["body"][0].as_buffer())
        doc, own, _, _ = _counted(table, links)
        back = back.sort_by("pair")
        total, top = back["total"].to_numpy(), back["best"].to_numpy(zero_copy_only=False)
        out = {"link_sum": np.zeros(len(table), np.int64), "link_best": np.zeros(len(table), np.int64)}
        if len(own):
            np.add.at(out["link_sum"], doc, total[own])
            np.add.at(out["link_best"], doc, top[own])
        return pa.table({c: table[c] for c in rest} | out)

    schema = docs.select(*rest, F.lit(0).cast("long").alias("link_sum"), F.lit(0).cast("long").alias("link_best")).schema
    return chunks.select("chunk", "body").groupBy("chunk").cogroup(answers.groupBy("asker")).applyInArrow(judge, schema)
