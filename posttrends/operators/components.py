"""Connected components of a large graph by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttrends.sources.stored import stored


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Add to each edge (u, v) the smallest v of its u as ``m``.

    A hub may hold a large part of all edges. The second, derived join key
    makes Spark shuffle both sides for the join, which is what lets adaptive
    execution split a hub's partition; the plain aggregate would be joined
    in place and could not be split.
    """
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("h", F.xxhash64("u"))
    keyed = edges.withColumn("h", F.xxhash64("u"))
    return keyed.join(smallest, ["u", "h"]).select("u", "v", "m")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    linked = _with_smallest(both).where(F.col("v") > F.col("u"))
    return linked.select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; edges have u > v."""
    moved = _with_smallest(edges).where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(edges.groupBy("u").agg(F.min("v").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(v, c): each node that has a link to another, and the smallest node it can reach.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats, self-links and null ends do not matter. Every round replaces the
    links by links to smaller nodes and writes them to shared storage, until
    a round changes nothing; the rounds needed grow with the logarithm of
    the graph's size. Nothing is collected but a count and a checksum.
    """
    links = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    links, before = stored(links, "component-links"), None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("u").alias("v"), F.col("v").alias("c"))
        before = now
        links = stored(_small_star(_large_star(links)), "component-links")
