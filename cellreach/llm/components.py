"""Connected components, using array-based union-find within a task and star contraction across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least

from cellreach.llm.groups import salted_left_join, with_group_aggregate
from cellreach.scratch import materialize


def merge_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``left``/``right`` pair in place in ``roots``, which maps each index to its component's minimum."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(links: DataFrame) -> DataFrame:
    """Given edges between ``node`` and ``root``, return each node with its component's minimum node as ``root``.

    The minimum node itself has no row. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), so long chains converge in few iterations.
    """
    oriented = links.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    while True:
        edges = materialize(oriented.filter("node != root").distinct())
        if _is_star_forest(edges):
            return edges
        oriented = _small_star(_large_star(edges))


def with_component_minimum(
    rows: DataFrame, links: DataFrame, value_col: str, name: str
) -> DataFrame:
    """Add column ``name`` with the minimum ``value_col`` over the connected component of each row's ``node``."""
    with_roots = salted_left_join(
        rows, connected_components(links), "node", spread_by=value_col
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "node"))
    return with_group_aggregate(
        with_roots, name, F.min, col(value_col), key="root", spread_by=value_col
    ).drop("root")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), bool_or("is_leaf").alias("is_leaf")
    )
    return degrees.filter("is_leaf AND edges > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it is smaller still."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return salted_left_join(edges, min_neighbours, "root", spread_by="node").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_minimum = with_group_aggregate(
        edges, "least", F.min, col("root"), key="node", spread_by="root"
    )
    return with_minimum.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )
