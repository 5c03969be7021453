"""Test geometry conversion, repair and simplification against brute-force implementations and JTS."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cellreach.functions import wkt
from cellreach.operators import shapes as operators
from cellreach.plans import ingest, reports, reports_sql, shapes
from tests import plane
from tests.support import (
    assert_same_rows,
    read_table,
    records,
    rows,
    run_sql,
    write_tables,
)

GEOMETRY_TYPE = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))


@pytest.fixture(scope="module", params=["data_dir", "small_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def staged(spark, folder):
    """Return staged features with well-formed WKT, keyed by ID and including their parsed polygons."""
    valid_ids = {
        feature_id
        for (feature_id,) in rows(
            shapes.geometry_from_wkt(spark, folder).filter("status = 'ok'"),
            "feature_id",
        )
    }
    features = read_table(folder, "boundary_features")
    return {
        row["feature_id"]: row | {"pieces": plane.parse_wkt(row["wkt"])}
        for row in features
        if row["feature_id"] in valid_ids
    }


def metres_per_unit(crs: str) -> int:
    return 1 if crs in ("EPSG:3857", "EPSG:3347") else 111_320


def assert_valid_geometry(jts, polygons):
    assert not polygons or jts(plane.spell(polygons)).isValid()
    for polygon in polygons:
        assert [plane.signed_area(ring) > 0 for ring in polygon] == [True] + [False] * (
            len(polygon) - 1
        )
        assert all(p != q for ring in polygon for p, q in zip(ring, ring[1:]))


def test_repaired_features_are_valid_and_preserve_area(spark, folder, staged, jts):
    result = records(shapes.repair_geometry(spark, folder))
    assert sorted(row["feature_id"] for row in result) == sorted(staged)
    for row in result:
        polygons, original = (
            plane.parse_wkt(row["wkt"]) or [],
            staged[row["feature_id"]]["pieces"],
        )
        assert_valid_geometry(jts, polygons)
        assert "E" not in (row["wkt"] or "")
        assert (row["piece_count"], row["hole_count"]) == (
            len(polygons),
            sum(len(polygon) - 1 for polygon in polygons),
        )
        assert row["area"] == pytest.approx(plane.even_odd_area(original), rel=1e-8)


def test_reprojected_vertices_round_trip_to_source_crs(spark, folder, staged):
    result = records(shapes.reproject_boundaries(spark, folder))
    assert {row["feature_id"] for row in result} == {
        feature_id for feature_id, row in staged.items() if row["crs"] != "EPSG:9999"
    }
    for row in result:
        reprojected, original = (
            sum(sum(polygons, []), [])
            for polygons in (row["geometry"], staged[row["feature_id"]]["pieces"])
        )
        for vertex, source_vertex in zip(reprojected, original, strict=True):
            assert (
                math.dist(plane.project_point(vertex, row["source_crs"]), source_vertex)
                * metres_per_unit(row["source_crs"])
                < 1e-6
            )
        bounds = [bound(axis) for bound in (min, max) for axis in zip(*reprojected)]
        assert [
            row["min_lon"],
            row["min_lat"],
            row["max_lon"],
            row["max_lat"],
        ] == bounds


def test_simplified_features_stay_within_tolerance(spark, folder, staged):
    result = records(shapes.simplify_boundaries(spark, folder))
    assert sorted(row["feature_id"] for row in result) == sorted(staged)
    for row in result:
        feature = staged[row["feature_id"]]
        polygons = plane.parse_wkt(row["wkt"])
        plane.assert_simplified(
            feature["pieces"], polygons, 7.3 / metres_per_unit(feature["crs"])
        )
        assert row["vertices_before"] == sum(
            map(len, plane.closed_rings(feature["pieces"]))
        )
        assert row["vertices_after"] == sum(map(len, plane.closed_rings(polygons)))


def test_rings_smaller_than_tolerance_simplify_to_triangles(spark):
    geometries = [
        [
            [
                [(0, 0), (2, 0.01), (4, 0), (4, 4), (0, 4), (0, 0)],
                plane.box(1, 1, 1.01, 1.01),
            ]
        ],
        [
            [[(0, 0), (3, 0.02), (6, 0.01), (9, 0), (0, 0)]],
            [[(1, 1)] * 6],
            [[(2, 2), (3, 3)]],
        ],
    ]
    wkt_df = spark.createDataFrame(
        [(plane.spell(geometry),) for geometry in geometries], "text string"
    )
    simplified_df = operators.simplify(
        wkt_df.withColumn("geometry", wkt.parse("text")), lit(0.1)
    )
    for row in records(
        simplified_df.select("text", wkt.to_wkt("geometry").alias("thinned"))
    ):
        plane.assert_simplified(
            plane.parse_wkt(row["text"]), plane.parse_wkt(row["thinned"]), 0.1
        )
    assert rows(simplified_df, "vertices_after") == [(9,), (11,)]


def test_fit_vertex_budget_finds_minimum_tolerance(spark, folder, staged):
    rings_by_source = defaultdict(list)
    for feature in staged.values():
        rings_by_source[feature["source"]] += [
            (ring, metres_per_unit(feature["crs"]))
            for ring in plane.closed_rings(feature["pieces"])
        ]

    def count_simplified_vertices(source, tolerance_metres):
        return sum(
            plane.douglas_peucker_count(ring, tolerance_metres / unit_metres)
            for ring, unit_metres in rings_by_source[source]
        )

    result = rows(shapes.fit_vertex_budget(spark, folder))
    assert [source for source, *_ in result] == sorted(rings_by_source)
    for source, vertices_before, budget, tolerance, vertices_after in result:
        assert (
            vertices_before == sum(len(ring) for ring, _ in rings_by_source[source])
            and budget == vertices_before // 2
        )
        if tolerance is None:
            assert (
                vertices_after is None
                and count_simplified_vertices(source, math.inf) > budget
            )
        else:
            assert (
                count_simplified_vertices(source, tolerance) == vertices_after <= budget
            )
            assert (
                tolerance == 0.1
                or count_simplified_vertices(source, tolerance - 0.1) > budget
            )


def test_geo_report_simplifies_only_the_configured_region(spark, data_dir):
    result = reports.coverage_by_div2_geo(spark, data_dir).toArrow()
    expected = run_sql(
        f"SELECT * EXCLUDE (place) FROM ({reports_sql.COVERAGE_BY_DIV2}) WHERE region != 'usa'",
        data_dir,
    )
    assert_same_rows(result.drop_columns(["geography", "vertex_count"]), expected)
    wkt_by_area = {
        (row["region"], row["code"]): row["geography"]
        for row in read_table(data_dir, "admin_areas")
        if row["layer"] == "div2"
    }
    for row in result.to_pylist():
        original = wkt_by_area[row["region"], row["div2_code"]]
        if row["div2_name"] is None:
            assert row["geography"] is None and row["vertex_count"] is None
            continue
        assert row["vertex_count"] == sum(
            map(len, plane.closed_rings(plane.parse_wkt(row["geography"])))
        )
        if row["region"] == "australia":
            plane.assert_simplified(
                plane.parse_wkt(original),
                plane.parse_wkt(row["geography"]),
                7.3 / 111_320,
            )
        else:
            assert row["geography"] == original


def test_wkt_round_trip_is_lossless(spark):
    values = [0.1 + 0.2, -1e-4 / 3, 12345678.901234567, 1e-30, 1e300, -0.0, 2e7, 1e-3]
    geometry = [[[[x, y] for x, y in zip(values, reversed(values))]]]
    wkt_df = spark.createDataFrame(
        [(geometry,)], f"geometry {wkt.GEOMETRY_TYPE}"
    ).select(wkt.to_wkt("geometry").alias("text"))
    assert wkt_df.select(wkt.try_parse("text")).first()[0] == geometry


def test_staged_names_are_decoded_and_class_codes_rounded(spark, tmp_path):
    # The second name is synthetic and contains a byte that is not valid UTF-8.
    cases = [
        (b"Qu\xe9bec ", "ISO-8859-1", 2.5, "Québec ", 3),
        (b"Qu\xe9bec", None, -0.5, "Qu�bec", -1),
        ("Łódź".encode(), None, 0.49999999999999994, "Łódź", 0),
        (None, None, math.nan, None, None),
        (b"", None, 2.0**63, "", None),
        (b"", None, None, "", None),
    ]
    features = [
        (feature_id, "s", "EPSG:4326", "007", *case[:3], "not even WKT")
        for feature_id, case in enumerate(cases)
    ]
    input_dir = write_tables(
        tmp_path,
        {
            "boundary_features": [
                *features,
                (9, "s", "EPSG:4326", "1", b"", None, 1.0, None),
            ]
        },
    )
    expected = [
        (feature_id, "s", "007", *case[3:]) for feature_id, case in enumerate(cases)
    ]
    assert rows(ingest.recast_staged_features(spark, input_dir)) == expected
