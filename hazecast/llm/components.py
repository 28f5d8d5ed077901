"""Connected components of an edge table, computed with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.joins import LookupTable
from hazecast.session import materialize


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.toDF("a", "b").filter("a <> b")
    return materialize(
        endpoints.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS below"
        ).distinct()
    )


def find_connected_components(edges_df: DataFrame) -> LookupTable:
    """Map each node of the two-column ``edges_df`` to its root, the smallest node in its component.

    Roots are omitted from the result. Each iteration redirects a node's edge to its smallest
    neighbour to that neighbour's smallest (pointer jumping), and moves its other edges to that
    neighbour (Liu and Tarjan 2019). Path lengths halve, the edge count never grows, and each
    component converges to a star.
    """
    edges = _canonicalize_edges(edges_df)
    while True:
        parents = LookupTable(
            edges.groupBy("node").agg(F.min("below").alias("below")), "node", "below"
        )
        joined = parents.attach(parents.attach(edges, "node", "own"), "below", "next")
        if not joined.filter("below <> own OR next IS NOT NULL").count():
            return parents
        edges = _canonicalize_edges(
            joined.selectExpr("if(below = own, node, own)", "coalesce(next, below)")
        )
