"""Connected components of an undirected graph held as an edge DataFrame.

Edges are redirected to ever smaller neighbours until every vertex points
straight at the least vertex of its component. A round first links each
vertex's larger neighbours to its least one, then its smaller neighbours, so
long paths shrink quickly and the number of rounds grows with the logarithm
of the graph's size. Each round is written to the cluster's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex of ``edges`` with the least vertex id of its component.

    Returns ``vertex, component``. Vertex ids must be comparable (strings
    compare by code point); edges with a null end are ignored. The loop ends
    only when nothing changes, so a component is never returned in parts.
    """
    pairs = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    alone = pairs.where("u = v").select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    links = pairs.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    links = links.distinct().checkpoint()
    before, now = None, _digest(links)
    while now != before:
        links = _link_smaller(_link_larger(links)).checkpoint()
        before, now = now, _digest(links)
    stars = links.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    centres = links.select(F.col("v").alias("vertex"), F.col("v").alias("component"))
    return stars.union(centres).union(alone).groupBy("vertex").agg(F.min("component").alias("component"))


def _link_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each vertex to the least vertex around it."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the least of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    others = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.union(least).distinct()


def _digest(links: DataFrame) -> tuple:
    """Number and mixed hashes of all links; equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).head())
