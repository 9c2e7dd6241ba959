"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``least``, the smallest node among u and all its v."""
    least = edges.groupBy("u").agg(F.min("v").alias("least")) \
        .select("u", F.least("u", "least").alias("least"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node with an edge.

    ``edges`` has two orderable columns of one type, ``u`` and ``v``, never null.  Each
    round links larger neighbours to the smallest one, then smaller ones, which
    turns every component into a star in a logarithmic number of rounds.  Minima
    are combined before the shuffle and joined back, so a node with very many
    neighbours is never gathered in one task.
    """
    stars = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct())
    mark = None
    while True:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        linked = _least_neighbour(larger.distinct())
        stars = stored(linked.select(F.col("v").alias("u"), F.col("least").alias("v"))
                       .union(linked.select("u", F.col("least").alias("v"))).where("u <> v").distinct())
        now = stars.select(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
