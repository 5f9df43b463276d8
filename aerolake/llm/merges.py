"""Byte-pair merges replayed over many pieces at once.

An inverted index lists, for every pair of neighbouring tokens that can merge,
where it stands in any piece.  The pair of the lowest rank is merged wherever
it occurs, which only changes the pairs with the tokens next to it; those are
looked up anew and put in the index.  Every piece so sees its merges in rank
order, as if it had been encoded alone.
"""

from __future__ import annotations

import base64
from heapq import heapify, heappop, heappush

import numpy as np

NEVER = np.int64(1 << 40)


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and ranks from the text of a rank file: a base64 token and a number per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def byte_of_letter() -> dict[str, int]:
    """How byte-level vocabularies write bytes as letters: printable ones as themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Merges:
    """Encodes pieces by the ranks of their tokens; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        keys, merged = np.array(sorted(pairs), np.int64).T
        self.keys, self.merged = np.ascontiguousarray(keys), np.ascontiguousarray(merged)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NEVER if it has none or a side is missing (-1)."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.merged[at], NEVER)

    def encode(self, texts: list[str]) -> list[list[int]]:
        raw = [t.encode() for t in texts]
        out = [[x] if (x := self.ranks.get(t)) is not None else None for t in raw]
        open_ = [i for i, x in enumerate(out) if x is None]
        if open_:
            for i, ids in zip(open_, self._replay([raw[i] for i in open_])):
                out[i] = ids
        return out

    def _replay(self, pieces: list[bytes]) -> list[list[int]]:
        # A zero byte's place before and after each piece holds no token and never merges.
        data = np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", np.uint8)
        ends = np.cumsum([len(p) + 1 for p in pieces])
        token = self.bytes[data]
        token[0] = -1
        token[ends] = -1
        n = len(token)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        rank = np.full(n, NEVER)
        rank[:-1] = self._rank(token[:-1], token[1:])
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def note(places: np.ndarray) -> None:
            found = rank[places]
            order = np.argsort(found, kind="stable")
            found, places = found[order], places[order]
            edges = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(found)]
            for a, b in zip(edges, edges[1:]):
                r = int(found[a])
                if r in index:
                    index[r].append(places[a:b])
                else:
                    index[r] = [places[a:b]]
                    heappush(queue, r)

        some = np.flatnonzero(rank < NEVER)
        if len(some):
            note(some)
        heapify(queue)
        while queue:
            r = heappop(queue)
            at = index.pop(r)
            at = np.unique(np.concatenate(at)) if len(at) > 1 else at[0]
            at = at[rank[at] == r]
            if not len(at):
                continue
            right = after[at]
            if len(at) > 1 and (right[:-1] == at[1:]).any():
                # In a run like aaa the pairs overlap: take every other one from the left.
                head = np.ones(len(at), bool)
                head[1:] = right[:-1] != at[1:]
                first = np.flatnonzero(head)
                step = np.arange(len(at)) - first[np.cumsum(head) - 1]
                at, right = at[step % 2 == 0], right[step % 2 == 0]
            token[at], token[right] = r, -2
            rank[right] = NEVER
            follow = after[right]
            after[at], before[follow] = follow, at
            places = np.concatenate([at, before[at]])
            rank[places] = self._rank(token[places], token[after[places]])
            places = places[rank[places] < NEVER]
            if len(places):
                note(places)
        kept = token > -2
        ids, stops = token[kept].tolist(), (np.cumsum(kept) - 1)[ends].tolist()
        return [ids[a + 1:b] for a, b in zip([0, *stops], stops)]
