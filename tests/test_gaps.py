"""Test gap clusters, dissolved patches, hop distances and site selection against in-memory reference algorithms."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit

from cellreach.functions import cells
from cellreach.jobs import gap_tracking
from cellreach.operators import cell_graph
from cellreach.operators import gaps as operators
from cellreach.plans import gaps
from cellreach.plans.assignment_sql import BUILD_GEOPOP
from cellreach.plans.hotspots_sql import LOAD_EXPLORER_SNAPSHOTS
from cellreach.plans.inputs import Inputs
from cellreach.plans.inputs_sql import COVERED, merged_signals
from cellreach.plans.state_sql import COVERED_HEXES, MERGE_SIGNALS
from cellreach.plans.survey_sql import RUN_MAPPERS_SURVEY
from cellreach.sources.tables import SCHEMAS
from cellreach.sources.warehouse import Warehouse
from tests import plane
from tests.support import read_table, records, rows, run_sql, table


class InMemoryGrid:
    """In-memory copy of the sample grid, used to compute expected results."""

    def __init__(self, data_dir: str):
        grid = read_table(data_dir, "population_grid")
        self.people = {row["h3_index"]: row["population"] or 0 for row in grid}
        self.rings = {
            row["h3_index"]: plane.parse_wkt(row["geography"])[0][0] for row in grid
        }
        self.covered = (
            set(run_sql(COVERED_HEXES, data_dir).column(0).to_pylist())
            & self.people.keys()
        )
        self.gaps = (
            set(run_sql(MERGE_SIGNALS, data_dir).column(0).to_pylist())
            & self.people.keys()
        ) - self.covered
        cells_by_edge = defaultdict(list)
        for cell, ring in self.rings.items():
            for edge in itertools.pairwise(ring):
                cells_by_edge[frozenset(edge)].append(cell)
        self.next_to = build_adjacency(
            pair for pair in cells_by_edge.values() if len(pair) == 2
        )


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def components(nodes: set, adjacency: dict):
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for cell in component:
            component += adjacency[cell] & unvisited
            unvisited -= adjacency[cell]
        yield sorted(component)


def find_nearest_sources(sources: set, adjacency: dict) -> dict:
    visited = frontier = {cell: (0, cell) for cell in sources}
    while frontier:
        candidates = sorted(
            ((hops + 1, source), neighbour)
            for cell, (hops, source) in frontier.items()
            for neighbour in adjacency[cell]
        )
        frontier = {
            neighbour: candidate
            for candidate, neighbour in reversed(candidates)
            if neighbour not in visited
        }
        visited = visited | frontier
    return visited


@pytest.fixture(scope="module")
def ground(data_dir):
    return InMemoryGrid(data_dir)


def test_gap_clusters_match_connected_components(spark, data_dir, ground):
    expected = [
        (
            component[0],
            len(component),
            sum(map(ground.people.get, component)),
            max(component, key=ground.people.get),
        )
        for component in components(ground.gaps, ground.next_to)
    ]
    assert rows(gaps.coverage_gap_clusters(spark, data_dir)) == sorted(expected)


def test_hops_to_coverage_match_breadth_first_search(spark, data_dir, ground):
    nearest_sources = find_nearest_sources(ground.covered, ground.next_to)
    assert rows(gaps.hops_to_coverage(spark, data_dir)) == [
        (cell, *nearest_sources.get(cell, (None, None)))
        for cell in sorted(ground.people)
    ]


def test_dissolved_patches_equal_union_of_hexagons(spark, data_root, jts):
    # Only the largest sample has patches with holes.
    data_dir = str(data_root / "sf0.1")
    grid = InMemoryGrid(data_dir)
    patches = {
        component[0]: component for component in components(grid.covered, grid.next_to)
    }
    result = records(gaps.dissolve_covered_cells(spark, data_dir))
    assert sorted(row["patch_id"] for row in result) == sorted(patches)
    assert any(row["hole_count"] for row in result)
    for row in result:
        component, boundary_edges = patches[row["patch_id"]], set()
        for cell in component:
            boundary_edges ^= set(map(frozenset, itertools.pairwise(grid.rings[cell])))
        (polygon,) = plane.parse_wkt(row["geography"])
        assert (
            row["geography"].startswith("POLYGON") and jts(row["geography"]).isValid()
        )
        assert {
            frozenset(edge) for ring in polygon for edge in itertools.pairwise(ring)
        } == boundary_edges
        assert [plane.signed_area(ring) > 0 for ring in polygon] == [True] + [
            False
        ] * row["hole_count"]
        assert (row["cells"], row["population"]) == (
            len(component),
            sum(map(grid.people.get, component)),
        )
        assert (row["hole_count"], row["edge_count"]) == (
            len(polygon) - 1,
            len(boundary_edges),
        )
        assert row["area"] == pytest.approx(
            sum(abs(plane.signed_area(grid.rings[cell])) for cell in component),
            rel=1e-9,
        )


@pytest.mark.parametrize("limit", [3, 100])
def test_planned_sites_match_greedy_selection_over_all_cells(
    spark, data_dir, ground, limit
):
    cells_by_region, expected = defaultdict(set), []
    for row in run_sql(BUILD_GEOPOP, data_dir).to_pylist():
        cells_by_region[row["region"]].add(row["h3_index"])
    for region, region_cells in sorted(cells_by_region.items()):
        demand, total_gain = {
            cell: ground.people[cell]
            for cell in region_cells & ground.gaps
            if ground.people[cell] > 0
        }, 0
        for site_no in range(1, limit + 1):
            if demand:
                site = max(
                    sorted(region_cells),
                    key=lambda cell: sum(
                        demand.get(target, 0)
                        for target in {cell, *ground.next_to[cell]}
                    ),
                )
                gain = sum(
                    demand.pop(target, 0) for target in {site, *ground.next_to[site]}
                )
                total_gain += gain
                expected.append((region, site_no, site, gain, total_gain))
    assert rows(gaps.plan_new_hotspots(spark, data_dir, limit)) == expected


@pytest.fixture(scope="module")
def winding_road(spark):
    """Build two paths and an isolated cell. The long path exits and re-enters blocks of every size and spans base cells."""
    blocks = [
        (20, 0, 0),
        (20, 0, 1),
        (20, 0, 0),
        (20, 3, 0),
        (21, 0, 0),
        (20, 0, 1),
        (22, 2, 2),
    ]
    nodes = [
        cells.id_template(8)
        + (base_cell << 45)
        + (digit1 << 42)
        + (digit2 << 39)
        + (999 - 40 * segment - step << 21)
        for segment, (base_cell, digit1, digit2) in enumerate(blocks)
        for step in range(40)
    ]
    edges = [
        sorted(pair)
        for pair in [
            *itertools.pairwise(nodes[:250]),
            *itertools.pairwise(nodes[250:-1]),
        ]
    ]
    return nodes, build_adjacency(edges), spark.createDataFrame(edges, "a long, b long")


@pytest.mark.parametrize("seam_links", [0, cell_graph.SEAM_LINKS])
def test_components_merge_across_blocks(spark, winding_road, monkeypatch, seam_links):
    nodes, adjacency, edges_df = winding_road
    monkeypatch.setattr(cell_graph, "SEAM_LINKS", seam_links)
    labelled_df = cell_graph.label_components(
        spark.createDataFrame(zip(nodes), "cell long"), edges_df
    )
    expected = sorted(
        (cell, component[0])
        for component in components(set(nodes), adjacency)
        for cell in component
    )
    assert rows(labelled_df, "cell", "component") == expected


def test_distances_propagate_across_blocks(spark, winding_road):
    nodes, adjacency, edges_df = winding_road
    sources = [nodes[0], nodes[130]]
    distances_df = cell_graph.compute_hop_distances(
        spark.range(1).select(explode(lit(sources)).alias("cell")), edges_df
    )
    assert rows(distances_df) == sorted(
        (cell, *nearest)
        for cell, nearest in find_nearest_sources(set(sources), adjacency).items()
    )


def find_neighbours_by_distance(centres: dict[str, tuple[float, float]]) -> dict:
    """Build an adjacency map by distance: cells are neighbours if and only if their centres are under 1.05 km apart."""
    cell_ids, (lon, lat) = list(centres), np.radians(list(centres.values())).T
    vectors = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    return build_adjacency(
        (cell_ids[a], cell_ids[b])
        for a, b in np.argwhere(vectors @ vectors.T > np.cos(1.05 / 6371))
        if a < b
    )


def test_adjacency_from_cell_ids_matches_shared_edges(spark, data_root):
    grid = InMemoryGrid(str(data_root / "sf0.1"))
    cells_df = spark.createDataFrame(
        [(int(cell, 16),) for cell in grid.people], "cell long"
    )
    assert (
        build_adjacency(
            (f"{a:x}", f"{b:x}")
            for a, b in rows(cell_graph.build_adjacency_edges(cells_df))
        )
        == grid.next_to
    )


def test_dissolve_tolerates_vertex_jitter_and_mixed_winding_order(
    spark, data_dir, ground, jts
):
    def make_jittered_wkt(cell: str) -> str:
        rng = random.Random(cell)
        vertices = [(x + rng.random() / 1e7, y) for x, y in ground.rings[cell][1:]][
            :: rng.choice([1, -1])
        ]
        return plane.spell([[[*vertices, vertices[0]]]])

    grid_df = table(
        spark,
        "population_grid",
        [(cell, 1, make_jittered_wkt(cell)) for cell in ground.covered],
    )
    patches_df = operators.dissolve_covered(grid_df, Inputs(spark, data_dir).signals())
    columns = "patch_id", "cells", "hole_count", "edge_count"
    assert rows(patches_df, *columns) == rows(
        gaps.dissolve_covered_cells(spark, data_dir), *columns
    )
    for wkt, area in rows(patches_df, "geography", "area"):
        assert jts(wkt).isValid() and jts(wkt).getArea() == pytest.approx(
            area, rel=1e-3
        )


def test_tracks_gap_changes_after_update(
    spark, data_dir, ground, warehouse, monkeypatch, tmp_path
):
    monkeypatch.setattr(Warehouse, "fresh", lambda *_, **__: warehouse)
    changes = rows(gaps.track_coverage_gaps(spark, data_dir))

    merged_df = warehouse.read("population_grid")
    populations = {
        cell: count or 0 for cell, count in rows(merged_df, "h3_index", "population")
    }
    for name in SCHEMAS.keys() - {"population_grid"}:
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    pq.write_table(
        merged_df.toArrow().select([0, 1, 2]), tmp_path / "population_grid.parquet"
    )
    signals_sql = merged_signals(
        f"(FROM explorer_updates UNION ALL BY NAME FROM ({LOAD_EXPLORER_SNAPSHOTS}))",
        f"(FROM mappers_updates UNION ALL BY NAME FROM ({RUN_MAPPERS_SURVEY}))",
    )
    uncovered = (
        run_sql(
            f"SELECT h3_index FROM {signals_sql} WHERE NOT {COVERED}", str(tmp_path)
        )
        .column(0)
        .to_pylist()
    )
    adjacency = find_neighbours_by_distance(
        {
            cell: (lon, lat)
            for cell, lon, lat in rows(merged_df, "h3_index", "lon", "lat")
        }
    )
    old_labels, new_labels = (
        {
            cell: component[0]
            for component in components(gap_cells, adjacency)
            for cell in component
        }
        for gap_cells in (ground.gaps, populations.keys() & uncovered)
    )
    transitions = defaultdict(list)
    for cell in old_labels | new_labels:
        transitions[old_labels.get(cell), new_labels.get(cell)].append(
            (1, ground.people.get(cell, 0), populations[cell])
        )
    assert {row[:2]: row[2:] for row in changes} == {
        pair: tuple(map(sum, zip(*counts))) for pair, counts in transitions.items()
    }
    edges_df = cell_graph.build_adjacency_edges(
        merged_df.select(cells.hex_to_long("h3_index").alias("cell"))
    )
    assert [(f"{a:x}", f"{b:x}") for a, b in rows(edges_df)] == sorted(
        (a, b) for a in populations for b in adjacency[a] if a < b
    )
    assert (
        sum(len(adjacency[cell] - ground.people.keys()) for cell in ground.people) > 100
    )
    assert (
        rows(
            gap_tracking.changes_since_baseline(
                Warehouse(spark, warehouse.root, warehouse.name)
            )
        )
        == changes
    )
