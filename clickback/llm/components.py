"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickback.llm.storage import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """`edges` (u, v) with the smallest v of each u; counted per task first, so a node with many edges is no burden."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("low")), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of `edges` (u, v) with the smallest node that it reaches: node, root.

    Two steps alternate until nothing changes: every node links its larger neighbours to its smallest one, then
    its smaller neighbours and itself. The number of turns grows with the logarithm of the longest path. Edges
    may repeat, point either way and loop; a node that only loops is left out, as are nulls.
    """
    edges = stored(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u > v").distinct())
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct()
        small = _to_smallest(large)
        edges = stored(
            small.select(F.col("v").alias("u"), F.col("low").alias("v")).filter("u > v")
            .unionAll(small.select("u", F.col("low").alias("v"))).distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = now
