"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of the longest path, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, when

from smeltery.operators.frames import alias_columns, pin, explode_rows
from smeltery.operators.joins import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, identified by the smallest node in it.

    The result omits isolated nodes and the smallest node of each component.
    """
    endpoints = alias_columns(
        node=greatest(*edges.columns), neighbour=least(*edges.columns)
    )
    directed_edges = pin(
        edges.select(*endpoints).filter(col("node") != col("neighbour")).distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = pin(_small_star(_large_star(directed_edges)))
    return directed_edges.withColumnRenamed("neighbour", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    node = col("node")
    neighbour = col("neighbour")
    return edges.select(
        explode_rows(
            {"node": node, "neighbour": neighbour},
            {"node": neighbour, "neighbour": node},
        )
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add the minimum of each node and its neighbours, without sending all of a high-degree node's edges to one task."""
    min_neighbours = edges.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("least")
    )
    return lookup_join(edges, min_neighbours, ["node"])


def _large_star(directed_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(directed_edges)).filter(
        col("neighbour") > col("node")
    )
    return larger_neighbours.select(*alias_columns(node="neighbour", neighbour="least"))


def _small_star(directed_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = when(col("neighbour") == col("least"), col("node")).otherwise(
        col("neighbour")
    )
    return (
        _with_min_neighbour(directed_edges)
        .select(*alias_columns(node=source, neighbour="least"))
        .distinct()
    )


def _is_star_forest(directed_edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    degrees = alias_columns(
        edges=count("*"), points_down=bool_or(col("neighbour") < col("node"))
    )
    return (
        _symmetrize_edges(directed_edges)
        .groupBy("node")
        .agg(*degrees)
        .filter("points_down AND edges > 1")
        .isEmpty()
    )
