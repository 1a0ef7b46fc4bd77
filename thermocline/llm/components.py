"""Connected components of a link table, by alternating star contractions.

Each round rewires every node to the smallest neighbour it knows, first among
larger neighbours, then among smaller ones; the number of rounds grows with the
logarithm of the longest chain.  Minima are aggregated before the shuffle and
joined back, so a node with very many links is split like any skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.llm.tables import written


def _star(edges: DataFrame) -> DataFrame:
    """(a, b) with b < a: hook every neighbour of a node on its minimum."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    large = (both.join(lowest, "a").where(F.col("b") > F.col("a"))
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    large = large.where("a <> b").distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    return (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has long columns a and b.  Returns (node, component) for every
    node with a link to another one; a component is named by its smallest node.
    Nulls and self-links are ignored."""
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = written(_star(edges), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
