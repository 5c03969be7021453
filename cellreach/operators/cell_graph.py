"""Connected components and hop distances on the cell adjacency graph. Cells are identified by numeric IDs.

A town or a road can connect a large share of all cells, over paths of any length. Traversing one hop at a time would
cost one shuffle per hop, so work is partitioned by *block*, a cell's coarse ancestor. A block holds at most 7^6 cells
regardless of data density and is processed in one pass. Only results that cross its boundary propagate to others.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from cellreach.functions import cells
from cellreach.functions.batches import expand_ranges, lengths_to_offsets
from cellreach.operators.grid import adjacent_cells
from cellreach.scratch import materialize

BLOCK_RESOLUTION = 2
# Once at most this many cross-block edges remain, they are merged in a single pass.
SEAM_LINKS = 1_000_000


def _block_id(cell: str, resolution: int = BLOCK_RESOLUTION) -> Column:
    return (
        cells.ancestor(col(cell), resolution)
        if resolution >= 0
        else lit(0).cast("long")
    )


def build_adjacency_edges(nodes: DataFrame) -> DataFrame:
    """Return one edge ``a < b`` per pair of cells adjacent in the H3 grid. ``cell`` values must be distinct."""
    candidate_edges = (
        adjacent_cells(nodes.select("cell"))
        .selectExpr("cell AS a", "neighbour AS b")
        .filter("a < b")
    )
    return materialize(
        candidate_edges.join(nodes.selectExpr("cell AS b"), "b", "left_semi").select(
            "a", "b"
        )
    )


def _find_block_components(links: pa.Table) -> pa.Table:
    """Map each node in a block to the smallest ID in its component, omitting nodes that map to themselves."""
    nodes, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    root = np.arange(len(nodes))
    while (
        (endpoint_roots := root[endpoints.reshape(2, -1)])[0] != endpoint_roots[1]
    ).any():
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_relabelled = nodes[root] != nodes
    return pa.table({"old": nodes[is_relabelled], "new": nodes[root][is_relabelled]})


def _relabel(rows: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined = rows.join(label_mapping.withColumnRenamed("old", column), column, "left")
    return joined.withColumn(column, coalesce("new", column)).drop("new")


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, the smallest cell ID connected to each row's ``cell`` through ``edges``.

    Edges are contracted within blocks at progressively coarser resolutions. The final pass handles the remaining
    edges: at most ``SEAM_LINKS``, or else those across base cells, of which the whole grid has under three million.
    """
    labelled = nodes.withColumn("component", col("cell"))
    remaining_edges = edges.select("a", "b")
    resolution = BLOCK_RESOLUTION
    while True:
        is_intra_block = _block_id("a", resolution) == _block_id("b", resolution)
        label_mapping = materialize(
            remaining_edges.filter(is_intra_block)
            .withColumn("block", _block_id("a", resolution))
            .groupBy("block")
            .applyInArrow(_find_block_components, "old long, new long")
        )
        labelled = _relabel(labelled, "component", label_mapping)
        if resolution < 0:
            return labelled
        remaining_edges = materialize(
            _relabel(
                _relabel(remaining_edges.filter(~is_intra_block), "a", label_mapping),
                "b",
                label_mapping,
            ).distinct()
        )
        remaining_count = remaining_edges.count()
        if not remaining_count:
            return labelled
        resolution = -1 if remaining_count <= SEAM_LINKS else resolution - 1


def _propagate_block_distances(steps: pa.Table, starts: pa.Table) -> pa.Table:
    """Compute the minimum ``(hops, source)`` from ``starts`` to each reachable cell in or adjacent to a block."""
    origin, target = (steps[name].to_numpy() for name in ("cell", "neighbour"))
    start, hops, source = (
        starts[name].to_numpy() for name in ("cell", "hops", "source")
    )
    nodes = np.unique(np.concatenate([origin, target, start]))
    origin, target, frontier = (
        np.searchsorted(nodes, ids) for ids in (origin, target, start)
    )
    target, degree = target[np.argsort(origin)], np.bincount(
        origin, minlength=len(nodes)
    )
    edge_offsets = lengths_to_offsets(degree)

    # Pack the hop count and source rank into one integer, so a plain minimum breaks ties by the smallest source ID.
    sources, rank = np.unique(source, return_inverse=True)
    hop_cost = max(len(sources), 1)
    infinity = np.iinfo(np.int64).max
    min_cost = np.full(len(nodes), infinity)
    min_cost[frontier] = hops * hop_cost + rank
    is_in_block = (degree > 0) | (min_cost < infinity)
    while len(frontier):
        edge_idx, frontier_idx = expand_ranges(edge_offsets[frontier], degree[frontier])
        neighbours = target[edge_idx]
        candidate_cost = min_cost[frontier][frontier_idx] + hop_cost
        frontier = np.unique(neighbours[candidate_cost < min_cost[neighbours]])
        np.minimum.at(min_cost, neighbours, candidate_cost)
    is_reached = min_cost < infinity
    hops, rank = np.divmod(min_cost[is_reached], hop_cost)
    return pa.table(
        {
            "cell": nodes[is_reached],
            "hops": hops,
            "source": sources[rank],
            "pending": ~is_in_block[is_reached],
        }
    )


def compute_hop_distances(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(cell, hops, source)`` for each reachable cell's nearest source, breaking ties by smallest source ID.

    Each iteration traverses whole blocks. A block is reprocessed only if another block finds a better path into it.
    """
    directed_edges = edges.selectExpr(
        "stack(2, a, b, b, a) AS (cell, neighbour)"
    ).withColumn("block", _block_id("cell"))
    distances = sources.selectExpr(
        "cell", "0L AS hops", "cell AS source", "true AS pending"
    )
    previous_distances = distances.limit(0)
    active_edges = directed_edges
    while True:
        frontier = distances.filter("pending").withColumn("block", _block_id("cell"))
        candidate_distances = (
            active_edges.groupBy("block")
            .cogroup(frontier.groupBy("block"))
            .applyInArrow(
                _propagate_block_distances,
                "cell long, hops long, source long, pending boolean",
            )
        )
        distances = materialize(
            previous_distances.unionByName(candidate_distances)
            .groupBy("cell")
            .agg(F.min(struct("hops", "source", "pending")).alias("path"))
            .select("cell", "path.*")
        )
        pending_blocks = distances.filter("pending").select(
            _block_id("cell").alias("block")
        )
        if pending_blocks.isEmpty():
            return distances.drop("pending")
        previous_distances = distances.withColumn("pending", lit(False))
        active_edges = directed_edges.join(
            pending_blocks.distinct(), "block", "left_semi"
        )
