"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.scratch import Workspace, cut_lineage


def connected_components(
    edges: DataFrame, workspace: Workspace | None = None
) -> DataFrame:
    """Map each ``node`` of an undirected two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no output row. Paths shrink geometrically with each iteration, until every component is a star.
    No step collects a node's neighbours, so high-degree nodes and giant components are safe.
    Iterations and the result are materialized in ``workspace``. If it is omitted, only the result is retained, in
    the shared scratch directory.
    """
    if workspace is None:
        with Workspace(edges.sparkSession) as temp_workspace:
            return cut_lineage(connected_components(edges, temp_workspace))
    pairs = edges.toDF("a", "b").filter("a <> b")
    directed_edges = workspace.keep(
        pairs.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS neighbour"
        ).distinct()
    )
    while not _has_converged(directed_edges):
        directed_edges = workspace.keep(
            _small_star(workspace.keep(_large_star(directed_edges)))
        )
    return directed_edges.withColumnRenamed("neighbour", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _with_min_neighbour(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    return lookup(
        edges,
        {
            "node": neighbourhoods.groupBy("node").agg(
                F.min("neighbour").alias("lowest")
            )
        },
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    reversed_edges = edges.selectExpr("neighbour AS node", "node AS neighbour")
    edges_with_min = _with_min_neighbour(reversed_edges, edges)
    return edges_with_min.selectExpr(
        "neighbour AS node", "coalesce(lowest, node) AS neighbour"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = _with_min_neighbour(edges, edges)
    return edges_with_min.selectExpr(
        "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbours."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("count_if(neighbour < node) > 0 AND count(*) > 1 AS open"))
    )
    return degrees.filter("open").isEmpty()
