"""Tests for H3 cell IDs and their conversion to and from coordinates."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import explode, expr, lit

from cellreach.functions import cells, wkt
from cellreach.operators import grid
from cellreach.operators.deliveries import index_delivery
from cellreach.operators.measures import measure_cells
from cellreach.operators.worklist import explode_child_cells
from cellreach.plans import hotspots, ingest, shapes
from cellreach.plans.inputs import Inputs
from cellreach.plans.inputs_sql import is_valid_cell_id
from cellreach.scratch import materialize
from tests import plane
from tests.support import read_table, records, rows, run_sql, table


def enumerate_descendants(spark, ancestors: list[int], resolution: int):
    """Return all descendant IDs, including invalid ones. Ancestors are passed without their unused digits."""
    finer_resolutions = range(resolution + 1, cells.RESOLUTION + 1)
    digits_sql = " + ".join(
        f"((id DIV {7**position} % 7) << {cells.digit_shift(r)})"
        for position, r in enumerate(finer_resolutions)
    )
    ids_df = spark.range(7 ** len(finer_resolutions)).select(
        explode(lit(ancestors)).alias("above"), "id"
    )
    return ids_df.select(
        cells.long_to_hex(
            expr(f"above + {cells.id_template(cells.RESOLUTION)} + {digits_sql}")
        ).alias("h3_index")
    )


def geometries(spark, shapes_by_key: dict):
    wkt_df = spark.createDataFrame(
        [(key, plane.spell(shape)) for key, shape in shapes_by_key.items()],
        "key string, text string",
    )
    return wkt_df.select("key", wkt.parse("text").alias("geometry"))


def test_child_cells_of_hexagon_and_pentagon(spark):
    children = rows(
        explode_child_cells(
            spark.createDataFrame(
                [("8828308281fffff",), ("8808000001fffff",)], "h3_index string"
            )
        )
    )
    assert [(child[8:11], is_center) for _, child, is_center in children[6:]] == [
        (digits, digits == "803")
        for digits in ("803", "807", "80b", "80f", "813", "817", "81b")
    ]
    assert [child[8:11] for _, child, _ in children[:6]] == [
        "003",
        "00b",
        "00f",
        "013",
        "017",
        "01b",
    ]


def test_only_exact_resolution_8_ids_are_valid(spark):
    valid = ["8828308281fffff", "8808000001fffff", "8808000023fffff", "88f2000001fffff"]
    invalid = [
        None,
        "",
        "8828308281FFFFF",
        " 8828308281fffff",
        "8828308281fffff\n",
        "8828308281ffff",
        "f" * 40,
    ]
    invalid += [
        "89283082803ffff",
        "882830828ffffff",
        "8828308281ffffe",
        "88f4000001fffff",
        "8808000003fffff",
        "8808000015fffff",
    ]
    ids_df = spark.createDataFrame([(text,) for text in valid + invalid], "text string")
    assert rows(ids_df.filter(cells.is_valid(cells.hex_to_long("text")))) == sorted(
        (text,) for text in valid
    )


def test_sample_grid_ids_match_hexagon_centroids(spark, data_root):
    measured_df = measure_cells(
        Inputs(spark, data_root / "sf0.1").read("population_grid")
    )
    centers_df = grid.cell_centers(
        measured_df.selectExpr("h3_index", "lon AS x", "lat AS y")
    ).withColumnRenamed("h3_index", "given")
    matched_df = grid.index_points(centers_df, "x", "y").filter(
        "h3_index = given AND hypot(lon - x, lat - y) < 1e-6"
    )
    assert matched_df.count() == measured_df.count() > 20_000


def test_cell_centers_round_trip_to_cell_ids_globally(spark):
    """Cover every resolution-2 cell with pseudorandom trailing digits, plus all cells near each pentagon."""
    suffix_sql = " + ".join(
        f"(pmod(xxhash64(id, {r}), 7) << {cells.digit_shift(r)})" for r in range(3, 9)
    )
    prefix_sql = f"(id % 122 << 45) + (id DIV 122 % 7 << 42) + (id DIV 854 % 7 << 39) + {cells.id_template(8)}"
    global_sample_df = spark.range(122 * 49 * 20).select(
        cells.long_to_hex(expr(f"{prefix_sql} + {suffix_sql}")).alias("h3_index")
    )
    ids_df = global_sample_df.union(
        enumerate_descendants(spark, [base << 45 for base in cells.PENTAGONS], 5)
    )
    round_trip_df = grid.index_points(
        grid.cell_centers(ids_df).withColumnRenamed("h3_index", "given")
    )
    total_count, mismatch_count = round_trip_df.selectExpr(
        "count(*)", "count_if(NOT h3_index <=> given)"
    ).first()
    assert total_count > 120_000 and mismatch_count == 0


def test_random_points_are_near_their_cell_centers(spark):
    points_df = spark.range(100_000).selectExpr(
        "rand(1) * 360 - 180 AS x", "degrees(asin(rand(2) * 2 - 1)) AS y"
    )
    centers_df = grid.cell_centers(grid.index_points(points_df, "x", "y"))
    distance_km_sql = (
        "111.2 * hypot(lat - y, (pmod(lon - x + 180, 360) - 180) * cos(radians(y)))"
    )
    assert centers_df.filter(f"{distance_km_sql} < 0.6").count() == 100_000


def test_polyfill_finds_each_cell_once_at_icosahedron_vertices_and_edges(spark):
    # Base cells 4 and 58 are centered on an icosahedron vertex, 1 and 39 on an edge, and 16 on a face.
    base_cells = (1, 4, 16, 39, 58)
    candidates = records(
        grid.cell_centers(
            enumerate_descendants(spark, [base << 45 for base in base_cells], 4)
        )
    )
    base_centers = {
        row["h3_index"]: (row["lon"], row["lat"])
        for row in candidates
        if row["h3_index"].endswith("000001fffff")
    }
    shapes_by_key = {
        cell: [
            [
                [(x - 0.05, y - 0.03), (x + 0.06, y - 0.04), (x, y + 0.05)],
                plane.box(x + 0.001, y, x + 0.02, y + 0.01),
            ]
        ]
        for cell, (x, y) in base_centers.items()
    }
    expected = sorted(
        (key, row["h3_index"])
        for key, shape in shapes_by_key.items()
        for row in candidates
        if plane.locate_point((row["lon"], row["lat"]), shape) == "inside"
    )
    assert len(shapes_by_key) == len(base_cells) and len(expected) > 200
    assert rows(grid.polyfill(geometries(spark, shapes_by_key), ["key"])) == expected
    expected_min_cells = [
        (key, min(cell for shape_key, cell in expected if shape_key == key))
        for key in sorted(shapes_by_key)
    ]
    assert (
        rows(grid.index_hexagons(geometries(spark, shapes_by_key), ["key"]))
        == expected_min_cells
    )


def test_district_polyfill_matches_dense_point_sampling(spark, data_dir):
    districts_df = materialize(shapes.reproject_boundaries(spark, data_dir))
    mesh_df = districts_df.selectExpr(
        "*", "explode(sequence(floor(min_lon * 400), ceil(max_lon * 400))) AS x"
    ).selectExpr(
        "feature_id",
        "x",
        "explode(sequence(floor(min_lat * 400), ceil(max_lat * 400))) AS y",
    )
    candidates_df = (
        grid.index_points(mesh_df, "x / 400", "y / 400")
        .select("feature_id", "h3_index")
        .distinct()
    )
    geometry_by_id = dict(rows(districts_df, "feature_id", "geometry"))
    expected = [
        (feature_id, cell)
        for feature_id, cell, lat, lon in rows(grid.cell_centers(candidates_df))
        if plane.locate_point((lon, lat), geometry_by_id[feature_id]) == "inside"
    ]
    assert rows(shapes.polyfill_boundaries(spark, data_dir)) == expected


def test_cell_centers_include_valid_ids_from_both_update_logs(spark, data_dir):
    union_sql = "SELECT h3_index FROM explorer_updates UNION SELECT h3_index FROM mappers_updates"
    expected = (
        run_sql(
            f"FROM ({union_sql}) WHERE {is_valid_cell_id('h3_index', 8)} ORDER BY 1",
            data_dir,
        )
        .column(0)
        .to_pylist()
    )
    assert [cell for cell, *_ in rows(shapes.cell_centers(spark, data_dir))] == expected


def test_hotspot_cell_ids_match_coordinates(spark, data_dir):
    match_counts = dict(
        rows(hotspots.index_hotspots(spark, data_dir).groupBy("agrees").count())
    )
    assert match_counts[True] > 400 and False not in match_counts


@pytest.fixture(scope="module")
def indexed(spark, data_dir):
    return materialize(shapes.index_cells(spark, data_dir))


def test_indexed_cell_centers_match_source_hexagon_centers(indexed, data_dir):
    staged_by_fid = {
        row["fid"]: row
        for row in read_table(data_dir, "population_features")
        if row["wkt"]
    }
    centers = records(grid.cell_centers(indexed))
    assert sorted(row["fid"] for row in centers) == sorted(staged_by_fid)
    for row in centers:
        vertices, population = (
            plane.parse_wkt(staged_by_fid[row["fid"]]["wkt"])[0][0][:-1],
            staged_by_fid[row["fid"]]["population"],
        )
        centroid = [sum(axis) / len(vertices) for axis in zip(*vertices)]
        assert (
            math.dist(
                plane.project_point((row["lon"], row["lat"]), "EPSG:3857"), centroid
            )
            < 1
        )
        assert row["population"] == (
            None
            if population is None
            else math.copysign(math.floor(abs(population) + 0.5), population)
        )


def test_population_merge_matches_dict_upsert(spark, data_dir, indexed):
    existing = {
        row["h3_index"]: row["population"]
        for row in read_table(data_dir, "population_grid")
    }
    incoming = {
        cell: population
        for _, cell, population in rows(indexed)
        if cell and population is not None and population >= 0
    }

    def get_merge_action(cell):
        if cell in existing and cell in incoming:
            return "unchanged" if existing[cell] == incoming[cell] else "updated"
        return "kept" if cell in existing else "inserted"

    expected = [
        (cell, existing.get(cell), population, get_merge_action(cell))
        for cell, population in sorted((existing | incoming).items())
    ]
    assert rows(ingest.merge_population_delivery(spark, data_dir)) == expected


def test_adjacency_is_symmetric_around_pentagons_and_across_face_edges(spark):
    ids_df = enumerate_descendants(
        spark, [base << 45 for base in (*cells.PENTAGONS, 1, 39, 16)], 5
    )
    valid_cells_df = grid.cell_centers(ids_df).select(
        cells.hex_to_long("h3_index").alias("cell")
    )
    neighbours_by_cell = defaultdict(list)
    for cell, _, neighbour in rows(
        grid.adjacent_cells(valid_cells_df), "cell", "direction", "neighbour"
    ):
        neighbours_by_cell[cell].append(neighbour)
    pentagons = {cells.id_template(8) + (base << 45) for base in cells.PENTAGONS}
    for cell, ring in neighbours_by_cell.items():
        assert len(ring) == len(set(ring) - {cell}) == (5 if cell in pentagons else 6)
        for neighbour, next_neighbour in zip(ring, ring[1:] + ring[:1]):
            assert neighbour not in neighbours_by_cell or {cell, next_neighbour} <= set(
                neighbours_by_cell[neighbour]
            )


def test_index_delivery_matches_index_hexagons_across_polygon_sizes(spark):
    rng, shapes_by_key = random.Random(4), {}
    for fid in range(300):
        x = rng.uniform(-170, 170)
        y = rng.uniform(-80, 80)
        width, height = (rng.choice([0.001, 0.004, 0.008, 0.03]) for _ in "xy")
        shapes_by_key[str(fid)] = [[plane.box(x, y, x + width, y + height)]]
    expected_cells = dict(
        rows(grid.index_hexagons(geometries(spark, shapes_by_key), ["key"]))
    )
    staged_rows = [
        (int(key), 1.0, plane.spell(shape)) for key, shape in shapes_by_key.items()
    ]
    indexed_df = index_delivery(
        table(spark, "population_features", staged_rows), "EPSG:4326"
    )
    assert 50 < len(expected_cells) < 250
    assert rows(indexed_df, "fid", "h3_index") == [
        (int(key), expected_cells.get(key)) for key in shapes_by_key
    ]
