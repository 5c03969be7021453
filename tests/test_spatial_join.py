"""Tests for the tiled spatial join and cell measurements, checked against exact arithmetic."""

import itertools
import random

import pytest
from pyspark.sql.functions import size

from cellreach.functions import geometry, wkt
from cellreach.operators.measures import measure_cells
from cellreach.operators.spatial_join import join_within, tile_shapes
from tests import plane
from tests.support import rows


def make_shapes_df(spark, shapes):
    wkt_df = spark.createDataFrame(
        [(shape_id, plane.spell(shape)) for shape_id, shape in enumerate(shapes)],
        "shape int, text string",
    )
    return wkt_df.select("shape", wkt.parse("text").alias("geometry"))


@pytest.mark.parametrize("tile_degrees", [0.5, 1.0, 0.7, 3.0, 100.0])
def test_join_matches_brute_force_point_in_polygon(spark, tile_degrees):
    # Use a regular grid so that many points fall exactly on edges, vertices and tile boundaries.
    rng = random.Random(1)

    def make_ring():
        return [
            (rng.randint(-5, 5), rng.randint(-5, 5)) for _ in range(rng.randint(3, 8))
        ]

    shapes = [
        [
            [make_ring() for _ in range(rng.randint(1, 2))]
            for _ in range(rng.randint(1, 2))
        ]
        for _ in range(20)
    ]
    shapes.append(
        [[plane.box(-5, -5, 5, 5), plane.box(-3, -3, 3, 3)], [plane.box(-1, -1, 1, 1)]]
    )
    points = list(itertools.product([step / 2 for step in range(-11, 12)], repeat=2))
    joined_df = join_within(
        spark.createDataFrame([*points, (None, 0.0)], "lon double, lat double"),
        make_shapes_df(spark, shapes),
        ["shape"],
        tile_degrees=tile_degrees,
    )
    expected = [
        (*point, n)
        for point in points
        for n, shape in enumerate(shapes)
        if plane.locate_point(point, shape) == "inside"
    ]
    assert rows(joined_df) == expected


def test_left_join_keeps_unmatched_and_out_of_range_points(spark):
    points_df = spark.createDataFrame(
        [(1.0, 1.0), (9.0, 9.0), (1e300, float("inf"))], "lon double, lat double"
    )
    joined_df = join_within(
        points_df, make_shapes_df(spark, [[[plane.box(0, 0, 2, 2)]]]), ["shape"], "left"
    )
    assert rows(joined_df, "lon", "shape") == [(1.0, 0), (9.0, None), (1e300, None)]


def test_interior_tiles_have_no_edges(spark):
    tiles_df = tile_shapes(
        make_shapes_df(spark, [[[plane.box(0.5, 0.5, 9.5, 9.5)]]]), ["shape"], 1.0
    )
    assert rows(tiles_df.groupBy(size("edges")).count()) == [(0, 64), (1, 32), (2, 4)]


def test_cell_area_and_centroid_match_general_polygon_calculation(spark):
    wkt_strings = [
        "POLYGON ((100 50, 104 50, 105 52, 104 57, 101 54, 99 51, 100 50))",
        "multipolygon(((100  50,99 51 ,101 54,104 57,105 52,104 50,100 50)))",
        "POLYGON ((100 50, 104 50, 105 52, 104\t57, 101 54, 99 51, 100 50))",
        plane.spell([[plane.box(0, 0, 4, 4), plane.box(1, 1, 2, 2)]]),
        "POLYGON ((0 0, 1 1, 2 2, 3 3, 2 2, 1 1, 0 0))",
    ]
    grid_df = spark.createDataFrame(
        [(str(index), text) for index, text in enumerate(wkt_strings)],
        "h3_index string, geography string",
    )
    parsed_df = measure_cells(grid_df).withColumn("geometry", wkt.parse("geography"))
    measured_df = parsed_df.withColumn("mass", geometry.mass("geometry"))
    result = rows(measured_df, "h3_index", "area", "lon", "lat", "mass")
    for _, area, lon, lat, expected in result:
        assert {"area": area, "lon": lon, "lat": lat} == pytest.approx(expected)
    assert result[3][1:4] == pytest.approx((15, 61 / 30, 61 / 30))
    assert result[4][1:4] == (0, None, None)


def test_tile_count_scales_linearly_with_thin_diagonal_length(spark):
    strips = [
        [[[(0, 0), (0.01, 0), (length + 0.01, length), (length, length)]]]
        for length in (4, 8)
    ]
    (_, short_count), (_, long_count) = rows(
        tile_shapes(make_shapes_df(spark, strips), ["shape"], 1 / 32)
        .groupBy("shape")
        .count()
    )
    assert short_count <= 3 * 4 * 32 + 3 and long_count <= 2 * short_count
