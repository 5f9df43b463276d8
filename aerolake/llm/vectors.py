"""Near-duplicate vectors by comparing all pairs.

However vectors are spread, no link is missed.  Equal vectors are compared once.
The others are dealt into blocks, and every pair of blocks is multiplied as two
matrices by a task of its own, so a crowd of vectors that all point the same way
is shared out like any other.  The time grows with the square of the number of
different vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.components import components
from aerolake.llm.exchange import pack, unpack
from aerolake.llm.storage import stored

BLOCKS, BLOCK_BYTES, STEP = 12, 16 << 20, 2048


def _matrix(column, kind: str) -> np.ndarray:
    """Vectors of one size from their bytes, scaled to length one."""
    rows = np.frombuffer(b"".join(x.as_py() for x in column), kind).astype(float).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index linked to each of n rows."""
    least = np.arange(n)
    while True:
        low = np.minimum(least[a], least[b])
        new = least.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == least).all():
            return least
        least = new


def near_vectors(vectors: DataFrame, similarity: float = 0.9) -> DataFrame:
    """Link vectors whose cosine, in double precision, is ``similarity`` or more.

    ``vectors`` has ``vec_id`` and ``embedding`` (array of float or double);
    other columns are ignored.  Returns a row per input row: ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (the smallest
    ``vec_id`` reachable by links, itself included) and ``kept`` (whether that
    is its own).  Null, empty and zero vectors, and those with null or
    non-finite components, are linked with nothing; vectors of different sizes
    aren't either.
    """
    kind = "<f4" if vectors.schema["embedding"].dataType.elementType.simpleString() == "float" else "<f8"
    own = vectors.schema["vec_id"].dataType.simpleString()

    def clean(batches):
        for batch in batches:
            found = []
            for x in batch.column(1):
                v = None if not x.is_valid else x.values.to_numpy(zero_copy_only=False).astype(kind)
                found.append(v.tobytes() if v is not None and np.isfinite(v).all() and v.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["vec_id", "v"])

    rows = vectors.select("vec_id", "embedding").mapInArrow(clean, f"vec_id {own}, v binary")
    rows = stored(rows.withColumn("node", F.when(F.col("v").isNotNull(), F.xxhash64("v"))), "vectors")
    # ``n`` says how many vectors are equal.
    single = stored(rows.where("v is not null").groupBy("node", "v").agg(F.count(F.lit(1)).alias("n")), "distinct-vectors")
    single = single.withColumn("size", F.length("v"))
    sizes = single.groupBy("size").agg(
        F.greatest(F.lit(BLOCKS), F.ceil(F.sum("size") / BLOCK_BYTES)).cast("int").alias("blocks"))

    def gather(key, table):
        return pa.table({"size": [key[0]], "blocks": [key[1]], "block": [key[2]],
                         "body": pa.array([pack(table.select(["node", "v", "n"]))], pa.binary())})

    blocks = stored(single.join(F.broadcast(sizes), "size").withColumn("block", F.pmod("node", "blocks").cast("int")).groupBy(
        "size", "blocks", "block").applyInArrow(gather, "size int, blocks int, block int, body binary"), "vector-blocks")
    pairs = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "size", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "body")

    def compare(key, table):
        parts = [unpack(body.as_buffer()) for body in table.sort_by("block")["body"]]
        alone = key[1] == key[2]
        both = pa.concat_tables(parts)
        node, n, x = both["node"].to_numpy(), both["n"].to_numpy(), _matrix(both["v"], kind)
        cut, links, found = len(parts[0]), np.zeros(len(x)), [(np.empty(0, int), np.empty(0, int))]
        for s in range(0, cut, STEP):
            first = slice(s, min(s + STEP, cut))
            for t in range(s if alone else cut, len(x), STEP):
                second = slice(t, min(t + STEP, len(x)))
                near = x[first] @ x[second].T >= similarity
                a, b = (np.triu(near, 1) if s == t else near).nonzero()
                if len(a):
                    links[first] += np.bincount(a, n[second][b], first.stop - s)
                    links[second] += np.bincount(b, n[first][a], second.stop - t)
                    least = _joined(first.stop - s + second.stop - t, a, b + first.stop - s)
                    place = np.concatenate([np.arange(s, first.stop), np.arange(t, second.stop)])
                    found.append((place, place[least]))
        least = _joined(len(x), *(np.concatenate(f) for f in zip(*found)))
        at = np.flatnonzero(links)
        return pa.table({"node": node[at], "linked": node[least[at]], "links": links[at].astype(np.int64)})

    links = stored(pairs.groupBy("size", "i", "j").applyInArrow(compare, "node long, linked long, links long"), "vector-links")
    groups = components(links.select("node", "linked"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    marks = stored(single.select("node", "n").join(groups, "node", "left").join(counts, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links")), "vector-marks")
    found = rows.select("vec_id", "node").join(marks, "node", "left")
    least = found.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    return found.join(least, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("least", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
