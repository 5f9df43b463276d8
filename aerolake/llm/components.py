"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.storage import stored


def _mark(edges: DataFrame) -> tuple:
    """A number pair that only stays the same if the edges do."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge: columns ``node``, ``component``.

    ``edges`` has two columns of longs, in either direction, repeats allowed.
    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then itself and its smaller ones, to the smallest node next to
    it.  That takes about the logarithm of the longest chain, and no step
    gathers a node's neighbours in one place.
    """
    a, b = edges.columns
    edges = stored(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges")
    mark = _mark(edges)
    while mark[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    hubs = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(hubs)
