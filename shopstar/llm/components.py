"""Connected components of a graph too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``): a component is its smallest node.

    Large-star and small-star steps in turn: every node's larger, then its
    smaller neighbours move to its smallest one, until nothing moves.  The
    number of steps grows with the logarithm of the longest path.  Stored
    minima keep both sides of each join splittable, so a node with very many
    neighbours doesn't hold up one task.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "links-least")
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.where("a <> b").distinct(), "links-large")
        least = stored(large.groupBy("a").agg(F.min("b").alias("least")), "links-least")
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        small = stored(small.where("a <> b").distinct(), "links-small")
        before, after = (d.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first() for d in (links, small))
        if before == after:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        links = small
