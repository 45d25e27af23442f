"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.common import reliable


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return (both.join(least, "a").filter(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("root").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least.select("a", F.col("root").alias("b"))).filter(F.col("a") != F.col("b"))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with a link; a component is its smallest node.

    ``links`` has two integer columns ``a`` and ``b``.  Each step keeps at most
    one row for a link, minima are combined before the shuffle, and its result
    is written to the shared folder, so that neither a node with very many
    links nor a lost executor holds up the work.  The steps end when no link
    changes; their number grows with the logarithm of the longest chain.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = reliable(ordered.filter(F.col("a") != F.col("b")).distinct())
    state = None
    while True:
        links = reliable(_small_star(_large_star(links).distinct()).distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
