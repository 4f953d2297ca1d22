"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uttermill.llm.frames import checkpoint_and_clean_shuffle
from uttermill.operators.joins import join_null_safe


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node that has an edge to another node.

    ``edges`` has two non-null numeric columns. Each component is identified by its smallest node.
    Edges are directed from the larger node to the smaller one, its parent. Each iteration attaches
    a node's other parents to its smallest parent and then applies pointer jumping, until the graph
    is a star forest. The edge count never grows, and long paths halve with every iteration.
    """
    non_loop_edges = edges.toDF("one", "other").where("one != other")
    pointers = non_loop_edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    pointers = checkpoint_and_clean_shuffle(pointers.distinct())
    while not _is_star_forest(pointers):
        min_parents = pointers.groupBy("node").agg(F.min("parent").alias("lowest"))
        reparented = join_null_safe(pointers, min_parents, ["node"]).selectExpr(
            "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
        )
        with_grandparents = join_null_safe(
            reparented, min_parents.toDF("parent", "above"), ["parent"], "left"
        )
        pointers = checkpoint_and_clean_shuffle(
            with_grandparents.selectExpr(
                "node", "nvl(above, parent) AS parent"
            ).distinct()
        )
    roots = pointers.select("parent").distinct().select("parent", "parent")
    return pointers.union(roots).toDF("node", "component")


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = pointers.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    nodes = endpoints.groupBy("id").agg(
        F.expr("any(has_parent) AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").count() == 0
