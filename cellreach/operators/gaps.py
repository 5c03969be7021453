"""Coverage gap analysis: uncovered clusters, distance to coverage and placement of new hotspots."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    flatten,
    lit,
    size,
    struct,
)

from cellreach.functions import cells, lines, wkt
from cellreach.functions.numbers import sum_or_zero
from cellreach.operators.cell_graph import (
    compute_hop_distances,
    label_components,
    build_adjacency_edges,
)
from cellreach.operators.columns import union_all
from cellreach.operators.grid import adjacent_cells
from cellreach.operators.measures import measure_cells
from cellreach.operators.ranking import top_n_per_group
from cellreach.operators.signals import covered_cells, is_covered
from cellreach.scratch import materialize

# A site's coverage overlaps that of at most this many sites, including itself: those within two hops.
_OVERLAPPING_SITES = 19
# Boundary edges are first merged within each ancestor at this resolution, which has at most 2,401 cells.
_STITCHING_RESOLUTION = 4


def _with_numeric_cell_id(df: DataFrame) -> DataFrame:
    return df.withColumn("cell", cells.hex_to_long("h3_index"))


def _select_uncovered_cells(signals: DataFrame) -> DataFrame:
    return signals.filter(col("surveyed") & ~is_covered()).select("h3_index")


def get_top_uncovered(area_cells: DataFrame, limit: int) -> DataFrame:
    """Return each second-level area's most populous uncovered cells and their share of its uncovered population."""
    ranked = top_n_per_group(
        area_cells.filter(~is_covered() & (col("population") > 0)),
        ["region", "div2_code"],
        [desc("population"), "h3_index"],
        limit,
        "h3_index",
        gap=col("population"),
    )
    return ranked.selectExpr(
        "region",
        "div2_code",
        "place",
        "h3_index",
        "population",
        "population / gap AS gap_share",
    )


def label_gap_cells(grid: DataFrame, signals: DataFrame) -> DataFrame:
    """Return surveyed, uncovered cells with ``population`` and ``cluster_id``, the smallest ID in their component."""
    cell_population = grid.select("h3_index", "population")
    gaps = materialize(
        _with_numeric_cell_id(
            cell_population.join(
                _select_uncovered_cells(signals), "h3_index", "left_semi"
            )
        )
    )
    return label_components(gaps, build_adjacency_edges(gaps)).withColumn(
        "cluster_id", cells.long_to_hex("component")
    )


def find_gap_clusters(grid: DataFrame, signals: DataFrame) -> DataFrame:
    """Summarize the connected components of surveyed, uncovered cells, each identified by its smallest cell ID."""
    population_desc_key = struct(-coalesce("population", lit(0)), "cell")
    return (
        label_gap_cells(grid, signals)
        .groupBy("cluster_id")
        .agg(
            count("*").alias("cells"),
            sum_or_zero("population").alias("population"),
            cells.long_to_hex(F.min(population_desc_key)["cell"]).alias("top_cell"),
        )
    )


def build_gap_state(grid: DataFrame, signals: DataFrame) -> DataFrame:
    """Return every cell's ``population`` and ``cluster_id``, which is null unless the cell is a gap."""
    clusters = label_gap_cells(grid, signals).select("h3_index", "cluster_id")
    return grid.select("h3_index", "population").join(clusters, "h3_index", "left")


def compare_gap_states(before: DataFrame, after: DataFrame) -> DataFrame:
    """Aggregate cells and population by cluster transition between two :func:`build_gap_state` results.

    A null cluster means the cell was not a gap in that state.
    """
    before_df, after_df = (
        state.selectExpr(
            "h3_index",
            f"population AS population_{suffix}",
            f"cluster_id AS cluster_{suffix}",
        )
        for suffix, state in (("before", before), ("after", after))
    )
    population_sums = (
        sum_or_zero(name).alias(name)
        for name in ("population_before", "population_after")
    )
    return (
        before_df.join(after_df, "h3_index", "full")
        .filter("cluster_before IS NOT NULL OR cluster_after IS NOT NULL")
        .groupBy("cluster_before", "cluster_after")
        .agg(count("*").alias("cells"), *population_sums)
    )


def _get_boundary_edges(cells_df: DataFrame) -> DataFrame:
    """Return ``(cell, line, corner)`` for each edge no other input cell shares, oriented with the cell on its left.

    Vertices are keyed by their three surrounding cells, so edges join even if their coordinates differ slightly.
    """
    neighbour_rings = (
        adjacent_cells(cells_df.select("cell"))
        .groupBy("cell")
        .agg(
            array_sort(
                collect_list(struct("direction", "neighbour", "lon", "lat"))
            ).alias("ring")
        )
    )
    edges = neighbour_rings.selectExpr(
        "*", "posexplode(ring) AS (place, facing)"
    ).selectExpr(
        "cell",
        "facing",
        "ring[pmod(place - 1, size(ring))] AS behind",
        "ring[pmod(place + 1, size(ring))] AS ahead",
    )
    squared_distance_sql = " + ".join(
        f"pow((pmod(v[0] - {neighbour}.lon + 180, 360) - 180) * cos(radians(v[1])), 2) + pow(v[1] - {neighbour}.lat, 2)"
        for neighbour in ("behind", "facing")
    )
    boundary_edges = materialize(
        edges.join(
            cells_df.selectExpr("cell AS inner"),
            col("facing.neighbour") == col("inner"),
            "left_anti",
        )
        .join(
            cells_df.select(
                "cell", flatten(flatten(wkt.parse("geography"))).alias("vertices")
            ),
            "cell",
        )
        .selectExpr(
            "cell",
            "array_sort(array(cell, behind.neighbour, facing.neighbour)) AS start",
            "array_sort(array(cell, facing.neighbour, ahead.neighbour)) AS stop",
            f"array_min(transform(vertices, v -> struct({squared_distance_sql}, struct(v[0] AS x, v[1] AS y) AS at))).at AS corner",
        )
    )
    line = concat_ws(
        ", ",
        wkt.format_vertex("corner.x", "corner.y"),
        wkt.format_vertex("next.x", "next.y"),
    ).alias("line")
    return boundary_edges.join(
        boundary_edges.selectExpr("start AS stop", "corner AS next"), "stop"
    ).select("cell", line, "corner")


def dissolve_covered(grid: DataFrame, signals: DataFrame) -> DataFrame:
    """Dissolve each connected component (patch) of covered cells into a single polygon.

    Boundary edges are merged per block first, so the per-patch step only merges lines that cross blocks and assembles
    the output WKT. Polygons are not split at the antimeridian.
    """
    covered = materialize(
        _with_numeric_cell_id(
            measure_cells(grid.join(covered_cells(signals), "h3_index", "left_semi"))
        )
    )
    adjacency_edges = build_adjacency_edges(covered)
    cells_and_boundaries = union_all(
        [covered.select("cell", "population", "area"), _get_boundary_edges(covered)]
    )
    block_aggregates = (
        label_components(cells_and_boundaries, adjacency_edges)
        .groupBy("component", cells.ancestor(col("cell"), _STITCHING_RESOLUTION))
        .agg(
            struct(
                count("area").alias("cells"),
                sum_or_zero("population").alias("population"),
                count("line").alias("edge_count"),
                F.sum("area").alias("area"),
            ).alias("sums"),
            F.min("corner").alias("corner"),
            lines.merge_lines(collect_list("line")).alias("lines"),
        )
    )
    patches = block_aggregates.groupBy("component").agg(
        *(
            F.sum(f"sums.{name}").alias(name)
            for name in ("cells", "population", "edge_count", "area")
        ),
        F.min("corner").alias("corner"),
        flatten(collect_list(F.filter("lines", lines.is_closed))).alias("closed"),
        flatten(
            collect_list(F.filter("lines", lambda line: ~lines.is_closed(line)))
        ).alias("open"),
    )
    # The westernmost vertex of a patch lies on its shell (exterior ring).
    shell_vertex = concat(lit(" "), wkt.format_vertex("corner.x", "corner.y"), lit(","))
    sorted_rings_sql = "array_sort(transform(rings, ring -> struct(NOT contains(ring || ',', on_shell), ring AS ring))).ring"
    return patches.withColumns(
        {"rings": concat("closed", lines.merge_lines("open")), "on_shell": shell_vertex}
    ).select(
        cells.long_to_hex("component").alias("patch_id"),
        "cells",
        "population",
        expr(
            f"concat('POLYGON ((', array_join({sorted_rings_sql}, '), ('), '))') AS geography"
        ),
        (size("rings") - 1).alias("hole_count"),
        "edge_count",
        "area",
    )


def compute_hops_to_coverage(grid: DataFrame, signals: DataFrame) -> DataFrame:
    """Return each cell's nearest covered cell and hop distance through inhabited cells, or nulls if unreachable."""
    sources = _with_numeric_cell_id(
        grid.join(covered_cells(signals), "h3_index", "left_semi")
    )
    return (
        _with_numeric_cell_id(grid)
        .join(
            compute_hop_distances(
                sources, build_adjacency_edges(_with_numeric_cell_id(grid))
            ),
            "cell",
            "left",
        )
        .select(
            "h3_index",
            col("hops").cast("int"),
            cells.long_to_hex("source").alias("nearest_covered"),
        )
    )


def compute_neighbour_coverage(
    area_cells: DataFrame, grid: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Sum the covered population per second-level area, both as is and assuming hotspots also cover adjacent cells."""
    hotspots = _with_numeric_cell_id(
        grid.select("h3_index").join(
            snapshot.filter("explorer_coverage"), "h3_index", "left_semi"
        )
    )
    hotspot_neighbours = (
        adjacent_cells(hotspots)
        .selectExpr("neighbour AS cell", "true AS beside")
        .distinct()
    )
    return (
        _with_numeric_cell_id(area_cells)
        .join(hotspot_neighbours, "cell", "left")
        .groupBy("region", "div2_code")
        .agg(
            sum_or_zero("population").alias("total"),
            sum_or_zero("population", is_covered()).alias("covered"),
            sum_or_zero("population", is_covered() | col("beside")).alias(
                "covered_loose"
            ),
        )
    )


def _select_sites_greedily(candidates: pa.Table, limit: int) -> pa.Table:
    candidates = candidates.sort_by("site")
    reachable_cells = candidates["reach"].combine_chunks()
    site_idx = reachable_cells.value_parent_indices().to_numpy()
    cell_ids, uncovered_population = (
        field.to_numpy().copy() for field in reachable_cells.flatten().flatten()
    )
    selected, gains = [], []
    while len(selected) < limit and uncovered_population.any():
        marginal_gain = np.zeros(len(candidates), np.int64)
        np.add.at(marginal_gain, site_idx, uncovered_population)
        selected.append(marginal_gain.argmax())
        gains.append(marginal_gain.max())
        uncovered_population[np.isin(cell_ids, cell_ids[site_idx == selected[-1]])] = 0
    return pa.table(
        {
            "region": candidates["region"].take(selected),
            "site_no": pa.array(range(1, len(selected) + 1), pa.int32()),
            "site": candidates["site"].take(selected),
            "gain": gains,
        }
    )


def plan_hotspots(geopop: DataFrame, signals: DataFrame, limit: int) -> DataFrame:
    """Greedily select up to ``limit`` sites per region, each maximizing the newly covered population.

    A site covers its own cell and its neighbours in the region. Each selection lowers the gain of at most 19 sites, so
    one of the initial top ``19 * limit`` is always unaffected and outranks every site outside that list. Pruning to
    these candidates therefore does not change the result, and bounds their number regardless of data size.
    """
    region_cells = materialize(
        _with_numeric_cell_id(
            geopop.join(
                _select_uncovered_cells(signals).withColumn("is_gap", lit(True)),
                "h3_index",
                "left",
            )
        )
        .selectExpr(
            "region", "cell", "IF(is_gap AND population > 0, population, 0) AS need"
        )
        .distinct()
    )
    uncovered = region_cells.filter("need > 0")
    neighbour_sites = adjacent_cells(uncovered).selectExpr(
        *uncovered.columns, "neighbour AS site"
    )
    sites = (
        uncovered.withColumn("site", col("cell"))
        .unionByName(neighbour_sites)
        .join(
            region_cells.selectExpr("region", "cell AS site"),
            ["region", "site"],
            "left_semi",
        )
        .groupBy("region", "site")
        .agg(collect_set(struct("cell", "need")).alias("reach"))
        .withColumn(
            "gain", expr("aggregate(reach.need, 0L, (gain, need) -> gain + need)")
        )
    )
    return (
        top_n_per_group(
            sites,
            ["region"],
            [desc("gain"), "site"],
            _OVERLAPPING_SITES * limit,
            "site",
        )
        .groupBy("region")
        .applyInArrow(
            lambda candidates: _select_sites_greedily(candidates, limit),
            "region string, site_no int, site long, gain long",
        )
        .select(
            "region",
            "site_no",
            cells.long_to_hex("site").alias("h3_index"),
            "gain",
            F.sum("gain")
            .over(Window.partitionBy("region").orderBy("site_no"))
            .alias("total_gain"),
        )
    )
