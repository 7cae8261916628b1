"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, long chains halve with each iteration, and the only aggregate over a node's neighbours is a minimum.
Edges are stored as (`node`, `parent`) with `parent < node`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.sources.scratch import materialize


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parents = _min_parents(edges).withColumnRenamed("node", "parent")
    return (
        edges.join(min_parents, "parent", "left")
        .selectExpr("node", "coalesce(lowest, parent) AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    with_min_parent = edges.join(_min_parents(edges), "node")
    return with_min_parent.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    node_status = endpoints.groupBy("node").agg(
        F.expr("some(has_parent) AND count(*) > 1 AS is_unsettled")
    )
    return node_status.filter("is_unsettled").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with the minimum node of its `component`, ignoring self-loops."""
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("node"),
        F.least(*pairs.columns).alias("parent"),
    )
    edges = edges.filter("node != parent").distinct()
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr(
        "explode(array(node, parent)) AS node", "parent AS component"
    ).distinct()
