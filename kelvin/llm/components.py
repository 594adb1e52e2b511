"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.llm.scratch import written


def _pointed_at_least(pairs: DataFrame) -> DataFrame:
    """From (node, neighbour) rows: every node and neighbour with the smallest id among them, as (node, neighbour)."""
    least = pairs.groupBy("node").agg(F.least(F.min("neighbour"), F.first("node")).alias("least"))
    return pairs.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest id that it is connected with.

    Returns node and component. Large-star and small-star rounds take turns: each
    hangs neighbours on their smallest common neighbour, so that long chains
    shrink in a few rounds. Every round is a table of at most one row per edge.
    """
    current = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        both = current.select(F.col("a").alias("node"), F.col("b").alias("neighbour")).union(current.select("b", "a"))
        large = _pointed_at_least(both).where("neighbour > node").select(
            F.col("neighbour").alias("node"), F.col("least").alias("neighbour")
        )
        hung = _pointed_at_least(large.where("node <> neighbour").distinct())
        small = hung.select(F.col("neighbour").alias("a"), F.col("least").alias("b")).union(hung.select("node", "least"))
        current = written(small.where("a <> b").distinct(), "edges")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
