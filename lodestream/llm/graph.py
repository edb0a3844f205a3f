"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestream.llm.common import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``a, b`` (long) -> ``node, component``: the smallest node reachable, for every node.

    In each round a node joins the smallest node next to it, and the merged nodes form the
    next, smaller graph; chains of any length take a logarithmic number of rounds. A node
    with very many edges is pre-aggregated, so no task holds all of them.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .distinct())
    labels = None
    while not edges.isEmpty():
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("next")).union(edges.select("b", "a"))
        nearest = both.groupBy("node").agg(F.min("next").alias("next")).select(
            "node", F.least("node", "next").alias("parent"))
        # Follow the parent's parent as well: it halves the depth of chains.
        step = cut_lineage(nearest.alias("x").join(nearest.alias("y"), F.col("x.parent") == F.col("y.node"))
                           .select("x.node", F.col("y.parent").alias("parent")))
        if labels is None:
            labels = step.withColumnRenamed("parent", "component")
        else:
            labels = cut_lineage(
                labels.join(step.withColumnRenamed("node", "component"), "component", "left")
                .select(labels["node"], F.coalesce("parent", "component").alias("component")))
        a, b = step.toDF("a", "new_a"), step.toDF("b", "new_b")
        edges = cut_lineage(
            edges.join(a, "a").join(b, "b").where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct())
    return labels if labels is not None else edges.toDF("node", "component")
