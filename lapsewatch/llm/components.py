"""Connected components of a graph represented as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.skew import skew_join
from lapsewatch.scratch import PersistFn, scratch_table


def connected_components(
    edges: DataFrame, persist: PersistFn = scratch_table
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    ``edges`` has two node columns. Self-loops, duplicates and edges with a null endpoint are
    ignored.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until the graph is a star forest. The edge count never grows, long
    paths shrink geometrically, and adjacency lists are never collected. Each step is materialised
    with ``persist``.
    """
    endpoints = [edges[0], edges[1]]
    oriented_edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges = persist(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = persist(_small_star(persist(_large_star(edges))))
    return edges


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the smallest out-neighbour of the node in ``endpoint_col``, if it has one."""
    min_neighbours = edges.groupBy(F.col("node").alias(endpoint_col)).agg(
        F.min("root").alias("least")
    )
    return skew_join(edges, min_neighbours, [endpoint_col], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges, "root").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    relink_exprs = ["if(root = least, node, root) AS node", "least AS root"]
    return _with_min_neighbour(edges, "node").selectExpr(*relink_exprs).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, points)")
    node_flags = endpoints.groupBy("end").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").count() == 0
