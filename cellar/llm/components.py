"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cellar.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: node, component.

    ``links`` has the columns a and b of one ordered type; direction, repeats and links of a node
    to itself do not matter, and links with a null end are ignored. Each round hangs the larger
    neighbours of every node, then the smaller ones, on the smallest node around, until only stars
    are left. A round is two aggregates and two joins, whose skewed keys Spark can split, and ends
    in a checkpoint, so a lost executor costs one round at most.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = materialize(links.where("a != b").select(high, low).distinct())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = found
        both = edges.union(edges.select("b", "a"))
        centre = both.groupBy("a").agg(F.least("a", F.min("b")).alias("top"))
        outer = both.join(centre, "a").where("b > a").select(F.col("b").alias("a"), F.col("top").alias("b"))
        centre = outer.groupBy("a").agg(F.min("b").alias("top"))
        moved = F.when(F.col("b") == F.col("top"), F.col("a")).otherwise(F.col("b")).alias("a")
        edges = materialize(outer.join(centre, "a").select(moved, F.col("top").alias("b")).distinct())
