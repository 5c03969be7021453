"""Test building the grid and reports from population releases. Files are synthetic; one is intentionally corrupt."""

import math

import pyarrow.parquet as pq
import pytest

from cellreach.jobs import assembly, downloads, ingest, population
from cellreach.operators import grid
from cellreach.plans import reports
from cellreach.plans.assignment_sql import ENRICH_BOUNDARIES
from cellreach.plans.ingest import assemble_population_grid
from cellreach.plans.inputs import Inputs
from cellreach.plans.inputs_sql import COVERED, SHARED_CTES, people, percent
from cellreach.sources.logs import MAPPERS, Log
from cellreach.sources.tables import SCHEMAS
from cellreach.sources.warehouse import Warehouse
from tests import files, plane
from tests import small_world as world
from tests.support import assert_same_rows, records, rows, run_sql, table, write_tables

CENSUS_SQL = f"""{SHARED_CTES}
    SELECT region, sums.div1_code, div2_code, div2_name, div1_name, cells, population, total, covered,
           {percent("covered", "total")} AS percent
    FROM (SELECT region, div1_code, div2_code, count(*) AS cells, {people()} AS population,
                 {people("update_time IS NOT NULL")} AS total, {people(COVERED)} AS covered
          FROM geopop LEFT JOIN signals USING (h3_index) GROUP BY region, div1_code, div2_code) AS sums
    LEFT JOIN ({ENRICH_BOUNDARIES}) USING (region, div2_code)"""


def make_population_geopackage(epsg: int, *features: tuple) -> bytes:
    projected = [
        (
            {"population": count},
            geometry and plane.project_polygons(geometry, f"EPSG:{epsg}"),
        )
        for count, geometry in features
    ]
    return files.geopackage(projected, {"population": "REAL"}, epsg)


def test_keeps_latest_valid_feature_and_records_rejections(spark, warehouse, tmp_path):
    hexagon = world.HEXAGON
    fragment = [[plane.box(65.947, 21.755, 65.948, 21.756)]]
    tables = {
        "source_files": [
            ("z.gpkg", "population", make_population_geopackage(3857, (1.0, hexagon)))
        ],
        "population_releases": [
            (9, "z.gpkg", make_population_geopackage(4269, (2.0, hexagon))),
            (
                10,
                "a/b.gpkg",
                make_population_geopackage(
                    4258, (3.0, hexagon), (7.0, None), (4.5, hexagon), (-0.5, hexagon)
                ),
            ),
            (
                11,
                "z.gpkg",
                make_population_geopackage(4326, (None, hexagon), (8.0, fragment)),
            ),
            (12, "z.gpkg", b"<html>Not found</html>"),
        ],
    }
    downloads.load_population(warehouse, Inputs(spark, write_tables(tmp_path, tables)))
    assert rows(
        assembly.assemble_grid(warehouse),
        "h3_index",
        "population",
        "file_name",
        "feature_no",
        "features",
    ) == [("8842f6c401fffff", 5, "a/b.gpkg", 2, 4)]
    assert rows(warehouse.read(assembly.REJECTED_FEATURES), "release_id", "reason") == [
        (10, "negative_population"),
        (11, "no_cell"),
        (11, "no_population"),
    ]
    assert rows(warehouse.read(ingest.UNREADABLE_FILES), "file_name") == [
        ("12/z.gpkg",)
    ]


@pytest.mark.parametrize("half_width", [0.0045, 0.03], ids=["one_cell", "oversize"])
def test_antimeridian_split_preserves_area_and_centroid(
    spark, tmp_path, jts, half_width
):
    west = 179.999 - half_width
    east = 179.999 + half_width - 360
    features = [
        (1.0, [[plane.box(west, lat, east, lat + 0.008)]]) for lat in range(-60, 61, 5)
    ]
    tables = {
        "population_releases": [
            (1, "far.gpkg", make_population_geopackage(3857, *features))
        ]
    }
    grid_df = assemble_population_grid(spark, write_tables(tmp_path, tables))
    result = records(
        grid.cell_centers(grid_df.withColumnsRenamed({"lon": "x", "lat": "y"}))
    )
    assert len(result) > 10
    for row in result:
        geometry = jts(row["geography"])
        assert geometry.isValid() and geometry.getNumGeometries() == 2
        assert geometry.getArea() == pytest.approx(2 * half_width * 0.008)
        assert (row["x"], row["y"]) == pytest.approx(
            (179.999, 5 * row["feature_no"] - 60 + 0.004), abs=1e-8
        )
        assert (
            plane.locate_point(
                (row["lon"], row["lat"]), plane.parse_wkt(row["geography"])
            )
            == "inside"
        )


def test_delivery_matches_release_across_antimeridian(spark, tmp_path, warehouse):
    boxes = [
        [[plane.box(179.997, lat, -179.994, lat + 0.008)]] for lat in range(-60, 61, 10)
    ]
    release = make_population_geopackage(3857, *((1.0, box) for box in boxes))
    grid_df = assemble_population_grid(
        spark, write_tables(tmp_path, {"population_releases": [(1, "far", release)]})
    )
    delivery = [
        (fid, 1.0, plane.spell(plane.project_polygons(box, "EPSG:3857")))
        for fid, box in enumerate(boxes)
    ]
    population.store_grid(warehouse, table(spark, "population_grid", []))
    population.merge_delivery(warehouse, table(spark, "population_features", delivery))
    expected = [
        pytest.approx(row, abs=1e-6) for row in rows(grid_df, "h3_index", "lon", "lat")
    ]
    assert (
        len(expected) > 5
        and rows(warehouse.read(population.GRID), "h3_index", "lon", "lat") == expected
    )


def test_sample_releases_produce_valid_cells_worldwide(spark, data_dir, jts):
    grid_df = assemble_population_grid(spark, data_dir)
    result = records(
        grid.cell_centers(grid_df.withColumnsRenamed({"lon": "x", "lat": "y"}))
    )
    assert (
        len(result) == grid_df.count()
        and len({int(row["h3_index"], 16) >> 45 for row in result}) == 122
    )
    for row in result:
        east_offset = ((row["x"] - row["lon"] + 180) % 360 - 180) * math.cos(
            math.radians(row["y"])
        )
        assert (
            abs(row["x"]) <= 180
            and math.hypot(east_offset, row["y"] - row["lat"]) < 5e-4
        )
    split_wkts = [
        row["geography"] for row in result if row["geography"].startswith("MULTI")
    ]
    assert split_wkts and all(
        jts(wkt).isValid() and jts(wkt).getEnvelopeInternal().getWidth() == 360
        for wkt in split_wkts
    )


def test_full_build_from_downloads_is_idempotent(
    spark, data_dir, warehouse, monkeypatch, tmp_path
):
    monkeypatch.setattr(Warehouse, "fresh", lambda *_, **__: warehouse)
    for name in SCHEMAS.keys() - {"population_grid"}:
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    first_run, second_run = (
        reports.coverage_from_downloads(spark, str(tmp_path)).toArrow()
        for _ in range(2)
    )
    assert (
        Log(warehouse, MAPPERS).read().count()
        == pq.read_metadata(f"{data_dir}/mappers_updates.parquet").num_rows
    )
    assert not spark.table(warehouse.qualified("div2_usa_by_county")).isEmpty()

    (assembled_dir := tmp_path / "assembled").mkdir()
    for name in SCHEMAS:
        if name in ("population_grid", "admin_areas"):
            pq.write_table(
                warehouse.read(name).drop("area", "lon", "lat").toArrow(),
                assembled_dir / f"{name}.parquet",
            )
        else:
            (assembled_dir / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    assert len(first_run) > 50
    for result in (first_run, second_run):
        assert_same_rows(result, run_sql(CENSUS_SQL, str(assembled_dir)))


def test_div1_views_include_geometry_and_suffix_when_enabled(
    spark, small_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(Warehouse, "fresh", lambda *_, **__: warehouse)
    report_df = reports.coverage_by_div1_geo(spark, small_dir)
    assert rows(report_df, "div1_code", "vertex_count") == [
        ("10", None),
        ("AK", None),
        ("AL", 5),
        ("UK", None),
    ]
    view_df = spark.table(warehouse.qualified("div1_usa_by_state_name_geo"))
    assert rows(view_df, "state", "geography") == [
        ("AK", None),
        ("AL", world.rectangle_wkt(0, 0, 8, 4)),
    ]
