"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for each node of the edges (``a``, ``b``); a component is named for
    its smallest node.

    Each pass takes the smallest name among a node's neighbours, then the name of that name, so
    long chains shrink by halves. Passes end when no name changes.
    """
    both = cut_lineage(edges.where("a <> b").select("a", "b")
                       .union(edges.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    names = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                        .select("node", F.least("node", "least").alias("component")))
    while True:
        near = (both.join(names.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        moved = names.join(near, "node").select("node", F.col("component").alias("old"),
                                                F.least("component", "near").alias("component"))
        further = names.select(F.col("node").alias("component"), F.col("component").alias("next"))
        after = cut_lineage(moved.join(further, "component", "left")
                            .select("node", "old", F.least("component", "next").alias("component")))
        changed = after.where("component <> old").limit(1).count()
        names = after.select("node", "component")
        if not changed:
            return names
