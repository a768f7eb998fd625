"""Connected components by iterative graph contraction, using DataFrame operations."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.stages import settle
from dockwatch.operators.skew import join_group_totals


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in a column with their ``component`` label. Unlabelled nodes are left unchanged."""
    mapping = labels.select(
        F.col("node").alias(column), F.col("component").alias("new_label")
    )
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("new_label", column))
        .drop("new_label")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``(node, other)`` edges with its ``component``, identified by one of its nodes.

    In each iteration, every node is labelled with the highest-degree node among itself and its neighbours.
    A star collapses in one iteration, and since ties are broken by hash, a path shrinks by a constant factor.
    """
    edges = settle(edges.filter(F.col("node") != F.col("other")), "links")
    label_history = []
    for iteration in count():
        if edges.isEmpty():
            break
        adjacency = edges.select("node", "other").union(edges.select("other", "node"))
        tie_break = F.pmod(F.xxhash64("other", F.lit(iteration)), F.lit(1 << 24))
        priorities = adjacency.groupBy("other").agg(
            (F.shiftleft(F.count("*"), 24) + tie_break).alias("standing")
        )
        candidates = join_group_totals(adjacency, priorities, ["other"]).withColumn(
            "node", F.explode(F.array("node", "other"))
        )
        best_label = F.max_by("other", F.struct("standing", "other"))
        labels = settle(
            candidates.groupBy("node").agg(best_label.alias("component")), "labels"
        )
        contracted = relabel(relabel(edges, "node", labels), "other", labels).filter(
            F.col("node") != F.col("other")
        )
        edges = settle(contracted.distinct(), "links")
        label_history.append(labels)
    components = (
        label_history.pop()
        if label_history
        else edges.select("node", F.col("other").alias("component"))
    )
    for labels in reversed(label_history):
        components = settle(relabel(labels, "component", components), "labels")
    return components.select("node", "component")
