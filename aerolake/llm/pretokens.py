"""The pieces of a text that byte-level BPE encodes one by one, for a whole batch at once.

The pieces are the successive matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

They are found from the characters' classes with array operations.  Most
pieces repeat, so ids are worked out once per different piece and looked up by
the piece's hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex

from aerolake.llm.exchange import groups_of
from aerolake.llm.words import run_hashes

OTHER, LETTER, NUMBER, SPACE, BREAK = range(5)
SUFFIXES = ("s", "t", "m", "d", "re", "ve", "ll")
#: Text per batch, and different pieces that a worker remembers.
BATCH_BYTES, REMEMBERED = 2 << 20, 3_000_000
_classes: list[np.ndarray] = []


def classes() -> np.ndarray:
    """The class of every code point, and BREAK for the one past the last, which separates texts."""
    if not _classes:
        found = np.full(0x110001, OTHER, np.uint8)
        valid = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
            for m in regex.finditer(pattern, valid):
                found[ord(m[0][0]):ord(m[0][-1]) + 1] = kind
        found[0xD800:0xE000] = OTHER
        found[0x110000] = BREAK
        _classes.append(found)
    return _classes[0]


class Pieces:
    """The pieces of a list of texts: code points, where each piece lies, its hash, and pieces per text."""

    def __init__(self, texts: list[str | None]):
        gap = np.uint32(0x110000).tobytes()
        self.chars = chars = np.frombuffer(gap.join([b"", *((t or "").encode("utf-32-le") for t in texts), b""]), np.uint32)
        kind = classes()[chars]
        after = np.append(kind[1:], BREAK)
        start = kind == BREAK
        start[1:] |= kind[1:] != kind[:-1]
        # The last of several white characters stays with what follows, as a piece or as its first space.
        start[:-1] |= (kind[:-1] == SPACE) & (after[:-1] != SPACE) & (after[:-1] != BREAK)
        led = np.flatnonzero((chars[:-1] == 32) & (kind[1:] < SPACE)) + 1
        start[led] = False
        for i in np.flatnonzero((chars == 39) & start & (after == LETTER)).tolist():
            pair = chars[i + 1:i + 3]
            for suffix in SUFFIXES:
                if len(pair) >= len(suffix) and all(c == ord(x) for c, x in zip(pair, suffix)):
                    start[i + 1] = False
                    start[i + 1 + len(suffix)] = True
                    break
        at = np.flatnonzero(start)
        length = np.diff(np.append(at, len(chars)))
        real = kind[at] != BREAK
        text = np.cumsum(~real)[real] - 1
        self.start, self.length = at[real].astype(np.int32), length[real].astype(np.int32)
        self.counts = np.bincount(text, minlength=len(texts))
        self.hash = run_hashes(chars[kind != BREAK], self.length)

    def text(self, i: int) -> str:
        return self.chars[self.start[i]:self.start[i] + self.length[i]].tobytes().decode("utf-32-le")


class Memory:
    """Ids of the pieces met so far, by hash; beyond ``most`` it starts anew."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = REMEMBERED):
        self.encode, self.most = encode, most
        self.clear()

    def clear(self) -> None:
        self.keys, self.at = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.size, self.ids = np.empty(0, np.int64), np.empty(0, np.uint32)

    def learn(self, batches: list[Pieces]) -> None:
        """Encode the pieces that are new, all together."""
        if len(self.keys) > self.most:
            self.clear()
        keys, texts = [], []
        for pieces in batches:
            found, first = np.unique(pieces.hash, return_index=True)
            new = self.keys.take(np.searchsorted(self.keys, found), mode="clip") != found if len(self.keys) else found == found
            keys.append(found[new])
            texts += [pieces.text(i) for i in first[new].tolist()]
        keys, first = np.unique(np.concatenate(keys), return_index=True)
        if not len(keys):
            return
        ids = self.encode([texts[i] for i in first.tolist()])
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter((x for i in ids for x in i), np.uint32, int(size.sum()))])
        place = np.searchsorted(self.keys, keys)
        self.keys, self.at = np.insert(self.keys, place, keys), np.insert(self.at, place, at)
        self.size = np.insert(self.size, place, size)

    def look_up(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a batch in order, and how many each text has."""
        found, place = np.unique(pieces.hash, return_inverse=True)
        own = np.searchsorted(self.keys, found)[place]
        size = self.size[own]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(self.at[own] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        edges = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(pieces.counts)])]
        return ids, np.diff(edges)


def encoded(batches: Iterator[pa.RecordBatch], column: str, memory: Memory,
            together: int = 3) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Tables of a few megabytes with their ids and ids per text.

    New pieces of ``together`` tables are encoded at a time.
    """
    held: list[tuple[pa.Table, Pieces]] = []

    def flush():
        memory.learn([p for _, p in held])
        for table, pieces in held:
            yield table, *memory.look_up(pieces)
        held.clear()

    for table in groups_of(batches, column, BATCH_BYTES):
        held.append((table, Pieces(table[column].to_pylist())))
        if len(held) == together:
            yield from flush()
    if held:
        yield from flush()
