"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.text import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` has the columns ``a`` and ``b``; the result has ``node`` and
    ``root``.  Each round links every node's larger neighbours, then its smaller
    ones, to its smallest neighbour.  The edges thereby turn into stars around
    the roots in a logarithmic number of rounds.  A node's neighbours are never
    gathered: their minimum is aggregated and joined back.  Self-loops and
    repeated edges do no harm; an empty graph has no rows.
    """
    current = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while not _only_stars(current):
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        kept = checkpointed(large.union(least.where("least < a").select("a", "least")).distinct())
        if _only_stars(kept):
            current = kept
            break
        least = kept.groupBy("a").agg(F.min("b").alias("least"))
        small = kept.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = checkpointed(small.union(least.select("a", "least")).distinct())
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _only_stars(edges: DataFrame) -> bool:
    """Whether every edge leads from a node with no other edge to a root."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
    # A node may have one edge up, or any number of edges down, but not both.
    tangled = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).where("ups > least")
    return tangled.isEmpty()
