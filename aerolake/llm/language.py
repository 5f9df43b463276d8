"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of its byte 1- to 3-grams, hashed to a
fixed number of places.  Each language's labelled texts are clustered into a few
centroids, which lets one language have several kinds of text.  A text takes the
language of the centroid with the largest cosine, and is rejected if it lies
farther from it than labelled texts of its length lie from theirs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = 1 << 14
#: Letters and bytes of non-ASCII characters count, in lower case; anything else is a gap.
FOLD = np.full(256, 32, np.uint8)
FOLD[97:123] = np.arange(97, 123)
FOLD[65:91] = np.arange(97, 123)
FOLD[128:] = np.arange(128, 256)
#: Share of the least similarity among labelled texts of a length that still counts as near.
LENIENCE = 0.6
ROUNDS = 12


def grams(text: str) -> np.ndarray:
    """The text's dampened n-gram counts by hashed place."""
    codes = FOLD[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))].astype(np.int64)
    pairs = codes[:-1] * 256 + codes[1:]
    triples = pairs[:-1] * 256 + codes[2:]
    places = np.concatenate([codes, (pairs * 40503 >> 3) % PLACES, (triples * 2654435761 >> 11) % PLACES])
    return np.sqrt(np.bincount(places, minlength=PLACES).astype(np.float32))


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _length_class(text_bytes: int) -> int:
    return min(int(text_bytes).bit_length(), 31)


@dataclass
class Centroids:
    """What ``identify`` needs of the labelled texts."""

    weight: np.ndarray
    centers: np.ndarray
    langs: list[str]
    least: np.ndarray

    def nearest(self, text: str) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether that is too far away."""
        own = _scaled(grams(text) * self.weight) @ self.centers.T
        best = int(own.argmax())
        return self.langs[best], float(min(max(own[best], 0.0), 1.0)), bool(own[best] < self.least[_length_class(len(text))])


def _cluster(rows: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means from centroids that lie far apart; the same rows give the same result."""
    centers = _scaled(rows.mean(axis=0, keepdims=True))
    while len(centers) < min(count, len(rows)):
        centers = np.vstack([centers, rows[(rows @ centers.T).max(axis=1).argmin()]])
    for _ in range(ROUNDS):
        own = (rows @ centers.T).argmax(axis=1)
        centers = np.vstack([_scaled(rows[own == i].mean(axis=0)) if (own == i).any() else centers[i]
                             for i in range(len(centers))])
    return centers


def fit_centroids(docs: DataFrame, per_language: int = 400, clusters: int = 4) -> Centroids | None:
    """Learn from about ``per_language`` texts of every ``lang`` value, drawn by a hash of the text.

    Rows with a null ``lang`` or ``text`` are left out and equal texts count
    once.  The sample, and so the model, has the same size for any corpus.
    Returns None if nothing is labelled.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("h"))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("h", 0.02).alias("n")).collect()
    if not sizes:
        return None
    span = 1 << 31
    drawn = F.lit(False)
    for row in sizes:
        drawn |= (F.col("lang") == row["lang"]) & (F.pmod("h", F.lit(span)) < int(min(1.0, per_language / row["n"]) * span))

    def count(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            rows = [zstandard.compress(grams(t).astype(np.float16).tobytes()) for t in texts]
            yield pa.RecordBatch.from_pydict({"lang": batch.column(0), "h": batch.column(2), "v": rows,
                                              "n": pa.array([len(t) for t in texts], pa.int64())})

    sample = known.where(drawn).dropDuplicates(["lang", "h"]).mapInArrow(
        count, "lang string, h long, v binary, n long").toPandas().sort_values(["lang", "h"])
    rows = np.stack([np.frombuffer(zstandard.decompress(v), np.float16) for v in sample["v"]]).astype(np.float32)
    weight = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))).astype(np.float32) + 1
    rows = _scaled(rows * weight)
    langs = sample["lang"].to_numpy()
    names = sorted(set(langs))
    found = [_cluster(rows[langs == x], clusters) for x in names]
    centers = np.vstack(found)
    near = (rows @ centers.T).max(axis=1)
    least = np.full(32, np.inf)
    np.minimum.at(least, [_length_class(n) for n in sample["n"]], near)
    # Longer texts lie nearer: a length is as lenient as any above it, and one below all that were met rejects nothing.
    first = int(np.isfinite(least).argmax())
    least = np.minimum(np.minimum.accumulate(least[::-1])[::-1], near[sample["n"].to_numpy().argmax()])
    least[:first] = 0.0
    return Centroids(weight, centers, [x for x, c in zip(names, found) for _ in c], LENIENCE * least)


def identify(docs: DataFrame, model: Centroids | None) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected`` to a table with a ``text`` column.

    The score is the cosine to the nearest centroid, from 0 to 1.  A null text,
    or one without a letter, is ``und`` with score 0 and rejected; so is any
    text if there is no model.  Input columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_rejected")

    def run(batches):
        for batch in batches:
            found = [model.nearest(t) if model and t and any(map(str.isalpha, t)) else ("und", 0.0, True)
                     for t in batch.column(batch.schema.get_field_index("text")).to_pylist()]
            lang, score, rejected = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
                [*batch.schema.names, "lang_pred", "lang_score", "lang_rejected"])

    schema = docs.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0), "lang_rejected": F.lit(True)}).schema
    return docs.mapInArrow(run, schema)
