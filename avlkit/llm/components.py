"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avlkit.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Ties the larger neighbours of each node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("root"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("root").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Ties each node and its smaller neighbours to the smallest of them; edges lead from u down to v."""
    least = edges.groupBy("u").agg(F.min("v").alias("root"))
    lower = edges.join(least, "u").where("v != root").select(F.col("v").alias("u"), F.col("root").alias("v"))
    return lower.unionByName(least.select("u", F.col("root").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(u, v) links of longs to (node, root), root the smallest node of the component.

    Alternates large-star and small-star steps until nothing changes. Both keep the
    components, and each pair of steps shortens long chains by half or more. Only nodes with a link to
    another node appear; self-links, repeated links and links with a null are ignored.
    """
    edges = stored(
        edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links"
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1_000_003)).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        before = state
        edges = stored(_small_star(_large_star(edges)), "links")
