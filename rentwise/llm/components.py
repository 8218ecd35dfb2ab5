"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.sources.lake import remove_made, stage


def _smallest(edges: DataFrame, to: DataFrame) -> DataFrame:
    """Links each ``b`` of ``edges`` (a, b) with the smallest neighbour ``m`` of its ``a``."""
    return edges.join(to, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the root is the smallest node it can reach.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are linked to the smallest node around it.  The
    smallest neighbour is aggregated before rows are shuffled, and the join
    that spreads it can be split, so one node may have any number of links.
    """
    spark = links.sparkSession
    made: list[str] = []
    edges = stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links", made)
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = _smallest(both.where("b > a"), least).distinct()
        large = stage(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links", made)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = _smallest(large, least).unionByName(least.select("a", F.col("m").alias("b")))
        edges = stage(small.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links", made)
        now = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == state:
            break
        state = now
        last = made.pop()
        remove_made(spark, made)
        made.append(last)
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots.select("node", F.col("node").alias("root")))
