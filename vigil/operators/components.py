"""Connected components by alternating star steps.

The edges are rewritten until they form stars around the smallest node of each component.
A *large star* links every larger neighbour of a node to the smallest node it can see, a
*small star* does the same with the smaller neighbours.  A chain of n nodes settles in a
number of rounds that grows with log n, and nothing stops the loop before it has settled.

Each star step is one grouped minimum with map-side partial aggregation and one join, so a
node with very many neighbours (a corporate proxy) is neither collected nor windowed in one
task.  The edges are checkpointed every round; a round that changes no edge ends the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import shared_root


def _stars(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges ``a > b``."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a")
    moved = small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``): the smallest node reachable from it.

    NULL ends are ignored; a node whose only edge leads to itself is its own component.
    """
    shared_root(edges.sparkSession)
    known = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select("a", "b").distinct().checkpoint()
    links = known.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    digest = lambda rows: rows.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    before = None
    while before != (now := digest(links)):
        before, links = now, _stars(links).checkpoint()
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    nodes = known.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def bipartite_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """``node, component`` for every ``node`` in ``edges``, linked by shared values of ``via`` (NULLs ignored).

    Every value of ``via`` becomes a star around its smallest node, so no pairs are formed.
    """
    shared_root(edges.sparkSession)
    known = edges.select(node, via).where(F.col(node).isNotNull() & F.col(via).isNotNull()).distinct().checkpoint()
    centres = known.groupBy(via).agg(F.min(node).alias("b"))
    found = connected_components(known.join(centres, via).select(F.col(node).alias("a"), "b"))
    return found.select(F.col("node").alias(node), "component")
