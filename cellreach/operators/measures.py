"""Compute planar ``area`` and centroid ``lon``, ``lat`` for tables that mostly contain hexagons.

Simple hexagons use unrolled expressions, which Spark compiles and which run several times faster than its
interpreted array functions. Pentagons and all other shapes fall back to the general formula.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from cellreach.functions import antimeridian, geometry, wkt
from cellreach.operators.columns import with_columns_evaluated_once, ensure_parallelism

_TRIANGLES = range(1, 5)


def _with_mass(
    df: DataFrame,
    is_hexagon: str,
    vertex_sql: Callable[[int, int], str],
    *fallback_exprs: Column,
) -> DataFrame:
    """Add ``_mass``, a struct of area and centroid, using a four-triangle fan triangulation for hexagons.

    ``vertex_sql(i, axis)`` returns SQL for one coordinate of a hexagon vertex. For all other rows, ``fallback_exprs``
    are applied in order to build the geometry ``_other``; each can reference the previous result.
    """
    exprs = []
    for axis, axis_name in enumerate("xy"):
        exprs.append(f"{vertex_sql(0, axis)} AS _{axis_name}0")
        exprs += [
            f"{vertex_sql(i, axis)} - _{axis_name}0 AS _{axis_name}{i}"
            for i in range(1, 6)
        ]
    exprs += [
        f"_x{i} * _y{i + 1} - _x{i + 1} * _y{i} AS _triangle{i}" for i in _TRIANGLES
    ]
    exprs.append(
        f"IF({is_hexagon}, {' + '.join(f'_triangle{i}' for i in _TRIANGLES)}, NULL) AS _doubled"
    )

    def centroid_sql(axis_name: str) -> str:
        moment = " + ".join(
            f"_triangle{i} * (_{axis_name}{i} + _{axis_name}{i + 1})"
            for i in _TRIANGLES
        )
        return f"_{axis_name}0 + try_divide({moment}, 3 * _doubled)"

    use_fallback = col("_doubled").isNull()
    hexagon_mass = F.expr(
        f"struct(abs(_doubled) / 2 AS area, {centroid_sql('x')} AS lon, {centroid_sql('y')} AS lat)"
    )
    triangulated = df.selectExpr("*", *exprs)
    for expr in fallback_exprs:
        triangulated = triangulated.withColumn("_other", when(use_fallback, expr))
    return with_columns_evaluated_once(
        triangulated,
        _mass=when(use_fallback, geometry.mass("_other")).otherwise(hexagon_mass),
    )


def measure_shapes(shapes: DataFrame) -> DataFrame:
    """Add the area and centroid of each row's ``geometry``, which must be valid."""

    def vertex_sql(i: int, axis: int) -> str:
        return f"get(get(_vertices, {i}), {axis})"

    with_vertices = shapes.selectExpr("*", "flatten(flatten(geometry)) AS _vertices")
    return _with_mass(
        with_vertices, "size(_vertices) = 7", vertex_sql, col("geometry")
    ).select(*shapes.columns, "_mass.*")


def measure_cells(grid: DataFrame) -> DataFrame:
    """Add the area and centroid of each cell's ``geography``, parsing hexagon vertices directly from the WKT.

    A grid that already has these columns, such as a stored one, is returned unchanged.
    """
    if {"area", "lon", "lat"} <= set(grid.columns):
        return grid

    def vertex_sql(i: int, axis: int) -> str:
        pair = f"get(_pairs, {i})" if i else "substring_index(_pairs[0], '(', -1)"
        return f"try_cast(substring_index(trim({pair}), ' ', {-1 if axis else 1}) AS double)"

    with_pairs = ensure_parallelism(grid, "h3_index").selectExpr(
        "*", "split(geography, ',', 8) AS _pairs"
    )
    # A cell has multiple polygons only if it was split at the antimeridian.
    unwrapped = when(
        size("_other") > 1, antimeridian.unwrap_longitudes("_other")
    ).otherwise(col("_other"))
    return _with_mass(
        with_pairs, "size(_pairs) = 7", vertex_sql, wkt.parse("geography"), unwrapped
    ).select(
        *grid.columns,
        "_mass.area",
        F.expr("IF(_mass.lon > 180, _mass.lon - 360, _mass.lon) AS lon"),
        "_mass.lat",
    )
