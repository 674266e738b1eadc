"""Connected components of a large graph, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import work_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``; the root is the smallest node reachable.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. Chains
    shorten to stars in a logarithmic number of rounds, and no task ever holds
    the neighbours of a node.
    """
    links = work_table(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "component-links",
    )
    before = None
    while True:
        both = links.union(links.select("root", "node"))
        smallest = both.groupBy("node").agg(F.min("root").alias("low"))
        smallest = smallest.select("node", F.least("node", "low").alias("low"))
        outward = both.where("root > node").join(smallest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        outward = outward.where("node <> root").distinct()
        lowest = outward.groupBy("node").agg(F.min("root").alias("low"))
        inward = outward.join(lowest, "node")
        links = work_table(
            inward.select("node", F.col("low").alias("root"))
            .union(inward.where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root")))
            .distinct(),
            "component-links",
        )
        # The links are final once they repeat: count and sums over (node, root).
        state = links.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")),
        ).first()
        if tuple(state) == before:
            break
        before = tuple(state)
    return links.union(links.select(F.col("root").alias("node"), "root")).distinct()
