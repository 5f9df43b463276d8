"""A word-pair language model with Katz backoff, trained and applied on a whole corpus.

Pair counts up to five are discounted by Good and Turing's estimate; the rest
lose a sliver, so that every history keeps some probability for words it has
not been followed by.  What a history frees goes to those words in proportion
to their own discounted probability, by a weight that makes the history's
probabilities sum to exactly one.  Words never seen in training share one
entry, which gets what the word counts free.

Counts stay in key ranges spread over the cluster (see ``exchange``): chunks of
documents ask for the counts of their own words and pairs, then for the backoff
weights of the histories they need.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.exchange import (SENT, answer, chunked, key_ranges, pack, sent, totals, unpack, with_answers)
from aerolake.llm.storage import stored
from aerolake.llm.words import Words, mix, powers

TOP = 5
SLIVER = 0.1
BEGIN, END = np.uint64(1), np.uint64(2)
RESULT = {"lm_tokens": pa.int64(), "lm_known": pa.int64(), "lm_train_tokens": pa.int64(), "lm_base": pa.float64(),
          "lm_score": pa.float64()}


def discounts(types: np.ndarray) -> np.ndarray:
    """Good-Turing factors for counts 1 to TOP from how many types have counts 1 to TOP + 1.

    Where a small corpus gives no factor between zero and one, half a count is taken off.
    """
    r = np.arange(1, TOP + 1)
    types = types.astype(float)
    with np.errstate(all="ignore"):
        rest = (TOP + 1) * types[TOP] / types[0]
        found = ((r + 1) * types[1:] / (r * types[:-1]) - rest) / (1 - rest)
    return np.where((found > 0) & (found < 1), found, (r - 0.5) / r)


class Tokens:
    """A chunk's tokens: lower-cased words and an end per text, with the token before each."""

    def __init__(self, column):
        words = Words(column, lower=True)
        self.n = words.counts + 1
        last = np.cumsum(self.n) - 1
        self.token = np.full(len(words) + len(self.n), END)
        self.token[np.arange(len(words)) + words.row] = words.hash
        self.row = np.repeat(np.arange(len(self.n)), self.n)
        self.before = np.empty_like(self.token)
        self.before[1:] = self.token[:-1]
        self.before[last - self.n + 1] = BEGIN
        pair = mix(self.before * powers(2)[1] + self.token)
        both = np.concatenate([self.token, pair, [BEGIN]])
        self.keys, first, place = np.unique(both, return_index=True, return_inverse=True)
        n = len(self.token)
        self.word, self.pair = place[:n], place[n:-1]
        # A history is the token before, so its place is that token's; texts begin with BEGIN's.
        self.history = np.concatenate([place[-1:], self.word[:-1]])
        self.history[last - self.n + 1] = place[-1]
        self.begin = place[-1]
        self.first = first - n  # of pairs: where the first of them stands


def _per_row(tokens: Tokens, values: np.ndarray, where: np.ndarray | None = None) -> np.ndarray:
    row = tokens.row if where is None else tokens.row[where]
    return np.bincount(row, values if where is None else values[where], len(tokens.n))


def _classes(row: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """How many of each row's counts are 1, 2, ... TOP, and how many are larger."""
    held = np.bincount(row * (TOP + 1) + np.minimum(counts, TOP + 1).astype(np.int64) - 1, minlength=size * (TOP + 1))
    return held.reshape(size, TOP + 1).T


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Every text's log10 probability under a model trained on the rows where ``train`` holds.

    Tokens are words with A-Z lower-cased, and one end per text.  Takes any
    table with a ``text`` column (null: empty) and returns its other columns
    with ``lm_tokens``; ``lm_known``, the tokens seen in training;
    ``lm_train_tokens``, all training tokens; ``lm_base``, the score under
    add-one word counts; and ``lm_score``, the model's.  These replace input
    columns of the same name.  Without training rows every token is unknown.
    """
    docs = docs.drop(*RESULT).withColumn("lm_train", F.coalesce(train, F.lit(False)))
    chunks = chunked(docs)
    ranges = key_ranges(chunks, 0.2)
    r = np.arange(1, TOP + 1)

    def ask(batches):
        for batch in batches:
            for chunk, body in zip(batch["chunk"].to_pylist(), batch["body"]):
                table = unpack(body.as_buffer())
                t, taught = Tokens(table["text"]), table["lm_train"].to_numpy()
                use = taught[t.row]
                adds = np.bincount(t.word[use], minlength=len(t.keys)) + np.bincount(t.pair[use], minlength=len(t.keys))
                adds[t.begin] = taught.sum()
                yield sent(chunk, t.keys, adds, ranges)

    def use_counts(chunk: int, table: pa.Table, back: pa.Table) -> pa.Table:
        t = Tokens(table["text"])
        count, own = answer(back)
        word, pair, past = count[t.word], count[t.pair], count[t.history]
        seen, high = pair > 0, pair > TOP
        known = word > 0
        lower = ~seen & known
        logs = np.zeros(len(word))
        logs[seen] = np.log10((pair[seen] - SLIVER * high[seen]) / past[seen])
        logs[lower] = np.log10(word[lower] - SLIVER * (word[lower] > TOP))
        weighed = ~seen & (past > 0)
        logs[weighed] -= np.log10(past[weighed])
        facts = {"base": _per_row(t, np.log10(word + 1.0)), "logs": _per_row(t, logs), "known": _per_row(t, known),
                 "backed": _per_row(t, ~seen), "unknown": _per_row(t, ~seen & ~known), "tokens": t.n}
        for name, part, of in (("pair", seen, pair), ("word", lower, word)):
            for i, row in enumerate(_classes(t.row[part], of[part], len(t.n))[:TOP]):
                facts[f"{name}{i + 1}"] = row
        # Each pair counts once in the corpus: with the first chunk that sent it.
        is_pair = t.first >= 0
        is_pair[t.begin] = False
        held = np.flatnonzero((own == 1) & (count > 0))
        types = held[is_pair[held]]
        words = held[~is_pair[held] & (held != t.begin)]
        at = t.first[types]
        needed, where = np.unique(np.concatenate([t.history[at], t.history[weighed]]), return_inverse=True)
        past_of = where[:len(at)]
        follower = word[at]
        sums = np.vstack([_classes(past_of, count[types], len(needed)), _classes(past_of, follower, len(needed)),
                          np.bincount(past_of, follower * (follower > TOP), len(needed))])
        whole = [np.bincount(np.minimum(count[x], TOP + 2).astype(np.int64), minlength=TOP + 3)[1:] for x in (words, types)]
        out = sent(chunk, t.keys[needed], sums, ranges)
        rest = table.drop_columns(["text", "lm_train"])
        body = pack(rest.append_column("lm_facts", pa.StructArray.from_arrays(
            [pa.array(v, pa.float64()) for v in facts.values()], list(facts))).combine_chunks())
        events = pack(pa.table({"row": t.row[weighed].astype(np.int32), "past": where[len(at):].astype(np.int32)}))
        taught = int(t.n[table["lm_train"].to_numpy()].sum())
        blank = pa.RecordBatch.from_pydict({
            "chunk": [chunk], "part": pa.array([-1], pa.int32()), "n": pa.array([taught], pa.int64()),
            "keys": pa.array([events], pa.binary()), "adds": pa.array([body], pa.binary())})
        seen_types = pa.array([[int(x) for w in whole for x in w]] + [None] * out.num_rows, pa.list_(pa.int64()))
        return pa.Table.from_batches([blank, out]).append_column("types", seen_types)

    counts = totals(chunks.select("chunk", "body").mapInArrow(ask, SENT))
    facts = stored(with_answers(chunks, counts, use_counts, SENT + ", types array<long>"), "lm-facts")
    told = facts.where("part = -1")
    n = 2 * (TOP + 2)
    row = told.agg(F.sum("n"), *[F.sum(F.col("types")[i]) for i in range(n)]).first()
    size, types = row[0] or 0, np.array([x or 0 for x in row[1:]])
    of_words, of_pairs = types[:TOP + 2], types[TOP + 2:]
    d1, d2 = discounts(of_words[:TOP + 1]), discounts(of_pairs[:TOP + 1])
    # What the word counts free is the chance of a word never seen.
    unseen = float(of_words[:TOP] @ (r * (1 - d1)) + SLIVER * of_words[TOP:].sum()) if size else 1.0
    entries = float(size + of_words.sum() + 1)
    names = [c for c in docs.columns if c not in ("text", "lm_train")]

    def finish(key, chunk: pa.Table, back: pa.Table) -> pa.Table:
        table, events = unpack(chunk["adds"][0].as_buffer()), unpack(chunk["keys"][0].as_buffer())
        f = {x.name: table["lm_facts"].combine_chunks().field(x.name).to_numpy()
             for x in table.schema.field("lm_facts").type}
        score = f["logs"] + f["unknown"] * np.log10(unseen) - f["backed"] * np.log10(max(size, 1))
        for i in range(TOP):
            score += f[f"pair{i + 1}"] * np.log10(d2[i]) + f[f"word{i + 1}"] * np.log10(d1[i])
        if len(events):
            sums = answer(back)[:-1].astype(float)
            freed = (r * (1 - d2)) @ sums[:TOP] + SLIVER * sums[TOP]
            taken = ((r * d1) @ sums[TOP + 1:2 * TOP + 1] + sums[-1] - SLIVER * sums[2 * TOP + 1]) / size
            with np.errstate(divide="ignore"):
                weight = np.log10(freed / (1 - taken))
            score += np.bincount(events["row"].to_numpy(), weight[events["past"].to_numpy()], len(table))
        found = {"lm_tokens": f["tokens"], "lm_known": f["known"], "lm_train_tokens": np.full(len(table), size),
                 "lm_base": f["base"] - f["tokens"] * np.log10(entries), "lm_score": score}
        return pa.table({c: table[c] for c in names} | {
            k: pa.array(v.astype(np.int64) if RESULT[k] == pa.int64() else v, RESULT[k]) for k, v in found.items()})

    weights = totals(facts.where("part >= 0").select("chunk", "part", "n", "keys", "adds"))
    schema = docs.select(*names, *[F.lit(0 if v == pa.int64() else 0.0).cast("long" if v == pa.int64() else "double")
                                   .alias(k) for k, v in RESULT.items()]).schema
    return told.groupBy("chunk").cogroup(weights.groupBy("chunk")).applyInArrow(finish, schema)
