"""I-Match fingerprints: hashes of a text's characteristic terms.

Terms in too many texts say nothing, and terms in very few are names, numbers
and errors that any edit changes, so only those within a band of inverse
document frequency count.  A text's distinct terms of the band are sorted and
hashed, once as a whole and once for each of several random subsets of the
band.  An edit changes the subsets that hold a changed term and leaves the
others as they were, so the share of equal hashes tells how alike two texts are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.exchange import groups_of, narrowed, restored, squeezed, widened
from aerolake.llm.words import Words, mix

#: Share of texts a term may be in: the band of inverse document frequency.
COMMONEST, RAREST = 0.3, 0.0005
#: A subset holds each term with one of these chances, so that short and long texts both have telling ones.
CHANCES = (1 / 8,) * 8 + (1 / 32,) * 12 + (1 / 128,) * 12 + (1 / 512,) * 8
RANGES = 256


def distinct_terms(column) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct terms (lower-cased words), sorted, and the text of each."""
    words = Words(column, lower=True)
    order = np.lexsort((words.hash, words.row))
    term, row = words.hash[order], words.row[order]
    new = np.ones(len(term), bool)
    new[1:] = (term[1:] != term[:-1]) | (row[1:] != row[:-1])
    return term[new], row[new]


@dataclass
class Lexicon:
    """The terms within the band, sorted.

    A text has only so many distinct terms, so no more than that number over
    ``RAREST`` can be in the band, however many texts there are.
    """

    terms: np.ndarray

    def fingerprints(self, column) -> np.ndarray:
        """A row of hashes per text; 0 stands for a subset that has none of its terms.

        Texts with no term of the band are hashed by all their terms.
        """
        term, row = distinct_terms(column)
        known = self.terms.take(np.searchsorted(self.terms, term), mode="clip") == term if len(self.terms) else term != term
        some = np.bincount(row[known], minlength=len(column)) > 0
        used = known | ~some[row]
        term, row = term[used], row[used]
        out = np.zeros((len(column), len(CHANCES) + 1), np.uint64)
        for i, chance in enumerate((1.0, *CHANCES)):
            drawn = mix(term + np.uint64(i * 7919 + 1))
            own = drawn <= np.uint64(int(chance * (2**64 - 2048)))
            at, values = row[own], drawn[own]
            first = np.flatnonzero(np.diff(at, prepend=-1))
            if len(first):
                # The terms are sorted, so weights by place make this a hash of the whole sequence.
                place = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
                out[at[first], i] = mix(np.add.reduceat(values * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)), first)) | np.uint64(1)
        return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal hashes among the subsets that either text has terms in; texts without terms are alike."""
    some = (a | b) != 0
    return np.where(some.any(axis=1), ((a == b) & some).sum(axis=1) / np.maximum(some.sum(axis=1), 1), 1.0)


def as_text(prints: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text, 8 digits for each hash."""
    data = np.ascontiguousarray((prints >> np.uint64(32)).astype(">u4")).view(np.uint8).reshape(len(prints), -1)
    return [row.tobytes().hex() for row in data]


def band_lexicon(docs: DataFrame, text: str = "text", commonest: float = COMMONEST, rarest: float = RAREST) -> Lexicon:
    """Count in how many texts each term is, over all texts, and keep the terms of the band."""

    def count(batches):
        terms, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for table in groups_of(batches, text, 4 << 20):
            found = distinct_terms(table[text])[0]
            terms, place = np.unique(np.concatenate([terms, *np.unique(found, return_counts=True)[:1]]), return_inverse=True)
            more = np.unique(found, return_counts=True)[1]
            counts = np.bincount(place, np.concatenate([counts, more]), len(terms)).astype(np.int64)
        part = (terms >> np.uint64(56)).astype(np.int64)
        edges = np.searchsorted(part, np.arange(RANGES + 1))
        cuts = [(p, a, b) for p, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([p for p, _, _ in cuts], pa.int32()),
            "terms": pa.array([narrowed(terms[a:b]) for _, a, b in cuts], pa.binary()),
            "counts": pa.array([squeezed(counts[a:b]) for _, a, b in cuts], pa.binary())})

    total = docs.count()

    def keep(table):
        terms, place = np.unique(np.concatenate([widened(x.as_buffer()) for x in table["terms"]]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([restored(x.as_buffer()) for x in table["counts"]]))
        own = terms[(counts <= max(commonest * total, 1)) & (counts >= rarest * total)]
        return pa.table({"terms": pa.array([narrowed(own)], pa.binary())})

    rows = docs.select(text).mapInArrow(count, "part int, terms binary, counts binary").groupBy("part").applyInArrow(
        keep, "terms binary").collect()
    return Lexicon(np.sort(np.concatenate([np.empty(0, np.uint64), *(widened(bytes(r[0])) for r in rows)])))


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Deal texts out in descending ``doc_id``, with what follows each stretch at its end.

    Returns ``part``, ``spare``, ``at``, ``doc_id`` and ``text``, sorted within
    partitions by part, spare and falling ``at``.  Spare rows are the first of
    the next part, and after the last part those of the first.  Only one id for
    each part goes through the driver.  Rows without an id come last.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 62))).alias("at"))
    shares = [i / parts for i in range(1, parts)]
    cuts = np.array(sorted(set(docs.approxQuantile("at", shares, 0.2 / parts))) if shares else [], np.int64)

    @F.pandas_udf("int")
    def part_of(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, at.to_numpy()).astype(np.int32))

    tops = docs.select("at").withColumn("part", part_of("at")).groupBy("part").agg(F.max("at")).toPandas().sort_values("part")
    own, top = tops.iloc[:, 0].to_numpy(), tops.iloc[:, 1].to_numpy()

    @F.pandas_udf("array<int>")
    def homes(at: pd.Series) -> pd.Series:
        # A part's first row also goes to the part before it, which is the next higher one.
        place = np.searchsorted(own, np.searchsorted(cuts, at.to_numpy()))
        after = own[(place + 1) % len(own)]
        return pd.Series([[p, q] if first else [p] for p, q, first in zip(own[place], after, top[place] == at.to_numpy())])

    order = ("part", "spare", F.desc("at"), F.xxhash64("text"))
    return docs.select("*", F.posexplode(homes("at")).alias("spare", "part")).select(
        "part", "spare", "at", "doc_id", "text").repartition(parts, "part").sortWithinPartitions(*order)


def compare_with_next(docs: DataFrame, lexicon: Lexicon, parts: int) -> DataFrame:
    """Fingerprint each text, and the text made of its first half and as much of the next one.

    The next text is that of the next lower ``doc_id``; after the last comes the
    first.  The edited text has its last ``n_chars // 2`` characters replaced by
    the next text's first as many (or all).  Returns ``doc_id``, ``n_chars``,
    ``edited``, both fingerprints, and how alike the text's is to the edited
    one's and to the next one's.  Null texts count as empty.
    """

    def run(batches):
        held = None
        for table in groups_of(batches, "text", 4 << 20):
            table = table if held is None else pa.concat_tables([held, table])
            held = table.slice(len(table) - 1)
            texts = [t or "" for t in table["text"].to_pylist()]
            edited = [t[:len(t) - len(t) // 2] + u[:len(t) // 2] for t, u in zip(texts, texts[1:])]
            own, changed = (lexicon.fingerprints(pa.array(x, pa.large_string())) for x in (texts, edited))
            yield from pa.table({
                "doc_id": table["doc_id"].slice(0, len(edited)), "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
                "edited": pa.array(edited, pa.string()), "fingerprint": as_text(own[:-1]), "edited_fingerprint": as_text(changed),
                "near_edited": likeness(own[:-1], changed), "near_next": likeness(own[:-1], own[1:]),
            }).filter(pa.compute.equal(table["spare"].slice(0, len(edited)), 0)).to_batches()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_next(docs, parts).mapInArrow(run, f"doc_id {kind}, n_chars long, edited string, fingerprint string, "
                                             "edited_fingerprint string, near_edited double, near_next double")
