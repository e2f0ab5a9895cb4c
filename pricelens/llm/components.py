"""Connected components of an edge table, found without gathering the graph.

Every node points to its smallest neighbour, the pointers are followed to their
ends, and the graph is contracted to those ends; this repeats until no edge is
left. Each step is a join or a pre-aggregated minimum between stored tables, so
a node with very many edges is never handled by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import materialize


def component_labels(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (``a``, ``b``) with their component's smallest node.

    Returns ``node`` and ``component``, one row per node that has an edge.
    Repeated edges, both directions and loops are allowed; rows with a null end
    are ignored.
    """
    nodes = F.explode(F.array("a", "b")).alias("node")
    edges = materialize(edges.dropna(subset=["a", "b"]).select("a", "b").distinct(), "component-edges")
    labels = edges.select(nodes).distinct().withColumn("component", F.col("node"))
    while True:
        edges = edges.filter("a <> b")
        if edges.isEmpty():
            return labels
        pointers = _ends(edges)
        ends_a = pointers.select(F.col("node").alias("a"), F.col("to").alias("end_a"))
        ends_b = pointers.select(F.col("node").alias("b"), F.col("to").alias("end_b"))
        low, high = F.least("end_a", "end_b").alias("a"), F.greatest("end_a", "end_b").alias("b")
        edges = materialize(edges.join(ends_a, "a").join(ends_b, "b").select(low, high).distinct(), "component-edges")
        moved = pointers.select(F.col("node").alias("component"), "to")
        labels = materialize(
            labels.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component")),
            "component-labels",
        )


def _ends(edges: DataFrame) -> DataFrame:
    """Where each node of ``edges`` gets by stepping to smaller neighbours: ``node``, ``to``."""
    steps = edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "to")
    pointers = materialize(steps.groupBy("node").agg(F.least(F.col("node"), F.min("to")).alias("to")), "component-pointers")
    while True:
        further = pointers.select(F.col("node").alias("to"), F.col("to").alias("further"))
        jumped = materialize(pointers.join(further, "to").select("node", "to", "further"), "component-pointers")
        pointers = jumped.select("node", F.col("further").alias("to"))
        if jumped.filter("to <> further").isEmpty():
            return pointers
