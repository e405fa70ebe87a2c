"""Distributed connected components for graphs of any size, using joins and partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import stored
from quayside.operators.lookup import lookup_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute (node, component) labels from (node, other) edges.

    `component` is the smallest node ID in the component, and that node gets no row of its own. In
    each iteration a node takes its smallest neighbour as its parent, transfers its other edges to
    that parent and then points to its grandparent (pointer jumping), so paths shrink geometrically.
    A node's adjacency list is never collected.
    """
    edges = input_edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    while True:
        parents = edges.groupBy("node").agg(F.min("other").alias("parent"))
        rewired_edges = (
            lookup_join(edges, parents, "node", how="inner")
            .filter("other != parent")
            .selectExpr("other AS node", "parent AS other", "true AS moved")
            .distinct()
        )
        grandparents = parents.selectExpr("node AS parent", "parent AS grandparent")
        shortcut_edges = lookup_join(parents, grandparents, "parent").selectExpr(
            "node",
            "coalesce(grandparent, parent) AS other",
            "grandparent IS NOT NULL AS moved",
        )
        edges = stored(shortcut_edges.unionByName(rewired_edges), "components")
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("node", "other AS component")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`, defaulting to the node's own ID."""
    labelled = lookup_join(df, components, "node")
    return labelled.withColumn("component", F.coalesce("component", "node"))
