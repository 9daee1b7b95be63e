"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlens.sources.sinks import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``(a, b)``; the component is its smallest node.

    Alternates two star operations (Kiveris et al., 2014) until only stars are
    left: every node hands its larger, then its smaller neighbours over
    to the smallest one. Both are joins on pre-aggregated minima, so a node with
    very many links is never gathered in one task. Links with a null end are ignored.
    """
    edges = links.select("a", "b").where("a <> b")
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(small.where("a <> b").distinct())
        # Done once every node either has one link to its component's smallest node or is that node.
        ends = edges.select("a", F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
        ends = ends.groupBy("a").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
        if ends.where("up > 1 OR (up = 1 AND least = 0)").isEmpty():
            break
    roots = edges.select("b", F.col("b").alias("component")).distinct()
    return cut_lineage(edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots))
