"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wattwise.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b``.  Each pass hangs the neighbours of every node onto the
    smallest of them, first those above the node and then those below it (large-star and
    small-star), until the links no longer change and each component is one star.

    Returns ``node, component``; nodes without a link to another node are left out.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        upper = (both.where("b > a").join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        floor = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(floor, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = lower.union(floor).distinct().checkpoint()
