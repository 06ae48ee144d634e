"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of rows (a, b); a component is its smallest node.

    Each pass hangs all neighbours of a node on the smallest of them, first the
    larger ones, then the smaller ones.  Long chains so shrink to stars in a
    number of passes that grows with the logarithm of their length, and no
    node's neighbours are ever gathered in one place.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = staged(large, "edges")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = large.join(least, "a")
        small = hung.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = staged(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
        if not _differ(edges, after):
            break
        edges = after
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def _differ(before: DataFrame, after: DataFrame) -> bool:
    """Whether two edge sets differ, by their counts and sums of hashes."""

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    return mark(before) != mark(after)
