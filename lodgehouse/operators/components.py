"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
number of edges never grows. Each step is a partial aggregation and a many-to-one join, so the
neighbours of a high-degree node are never collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.operators.joins import lookup
from lodgehouse.scratch import materialize


def find_connected_components(
    pairs: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its component.

    Root nodes, including isolated nodes, are omitted.
    """
    edges = pairs.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = materialize(edges.distinct(), "edges")
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if lower."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _get_min_neighbours(edges), ["node"], "inner")
    new_source = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        new_source.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"), F.bool_or("points").alias("points")
    )
    return degrees.filter("points AND edges > 1").isEmpty()
