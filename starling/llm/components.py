"""Connected components of a graph given as pairs, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.storage import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step on edges (node, other), node > other. Each node ties neighbours to the least id
    around it: in a large star those above the node, in a small star those below and itself."""
    if large:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        moved = both.join(least, "node").where("other > node")
        return moved.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    moved = edges.join(least, "node").where("other > least")
    return (moved.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .union(least.select("node", F.col("least").alias("other"))).distinct())


def components(pairs: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the pairs' first two columns: the least id that
    can be reached from it. That least node itself has no row. Null ends and loops are ignored.

    Each round halves distances at least, so even long chains take few rounds; each round's edges
    are stored in the shared folder. Only a count and a checksum reach the driver.
    """
    a, b = (F.col(f"`{c}`") for c in pairs.columns[:2])
    edges = stored(pairs.where(a != b).select(F.greatest(a, b).alias("node"),
                                              F.least(a, b).alias("other")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
                          ).first()
        if state == before or not state[0]:
            return edges.withColumnRenamed("other", "component")
        before = state
        edges = stored(_star(_star(edges, large=True), large=False), "edges")
