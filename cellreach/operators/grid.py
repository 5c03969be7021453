"""Convert between resolution-8 H3 ids and geographic coordinates in codegen-compiled Spark SQL.

All conversions use a *lattice point*: an icosahedron ``_face`` and integer coordinates ``_a``, ``_b`` on that face.
See :mod:`cellreach.functions.icosahedron` for the lookup tables. Intermediate columns start with an underscore.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, explode, expr, radians, struct, when

from cellreach.functions import cells, geometry
from cellreach.functions.icosahedron import (
    BASE_SPACING,
    EDGE_NORMALS,
    FACES,
    FOLD_COS,
    FOLD_SIN,
    OMEGA,
    grid_tables,
)
from cellreach.operators.columns import with_columns_evaluated_once
from cellreach.operators.spatial_join import tile_index_sql, tile_shapes, within_tile

_DIGIT_PAIRS = range(cells.RESOLUTION // 2)
_STEPS_PER_BASE = 7 ** len(_DIGIT_PAIRS)
# Distance from the centre of the globe to a face, in lattice units (the spacing between adjacent cells).
_HEIGHT = _STEPS_PER_BASE / BASE_SPACING
_SIN_60 = float(OMEGA.imag)
# SQL expressions that convert a lattice point to Cartesian coordinates on its face.
_PLANE_STEPS = (
    "_a - _b * 0.5D AS _x",
    f"_b * {_SIN_60!r}D AS _y",
    f"{_HEIGHT!r}D AS _height",
)
# 620 metres: greater than any centre-to-vertex distance and less than any centre-to-centre distance.
_OWN_DEGREES = 0.005576

POLYFILL_TILE_DEGREES = 1 / 32


def _lookup_sql(table: np.ndarray, index: str) -> str:
    """Return SQL that indexes a constant lookup table, encoded as one JSON literal to avoid thousands of literals."""
    data_type = (
        "array<" * table.ndim
        + ("double" if table.dtype.kind == "f" else "int")
        + ">" * table.ndim
    )
    return f"get(from_json('{json.dumps(table.tolist(), separators=(',', ':'))}', '{data_type}'), {index})"


def _axes_step() -> str:
    """Return the SQL expression for ``_axes``: the three unit vectors of ``_face``, flattened into one array."""
    return f"{_lookup_sql(grid_tables().axes.reshape(-1, 9), '_face')} AS _axes"


def _vector_steps(lon: str, lat: str) -> list[str]:
    """Return SQL expressions that convert longitude and latitude to a 3D unit vector."""
    return [
        f"cos(radians({lat})) * cos(radians({lon})) AS _v0",
        f"cos(radians({lat})) * sin(radians({lon})) AS _v1",
        f"sin(radians({lat})) AS _v2",
    ]


def _along_steps() -> list[str]:
    """Return SQL expressions for the unit vector's components along each of ``_axes``."""
    return [
        " + ".join(f"_v{i} * get(_axes, {3 * axis + i})" for i in range(3))
        + f" AS _w{axis}"
        for axis in range(3)
    ]


def _projection_steps() -> list[str]:
    """Return SQL expressions that project the face-axis components to fractional lattice coordinates ``_ra``, ``_rb``."""
    return [
        f"{_HEIGHT!r}D / greatest(_w0, 1e-3) AS _stretch",
        f"_stretch * _w2 * {1 / _SIN_60!r}D AS _rb",
        f"_stretch * (_w1 + _w2 * {0.5 / _SIN_60!r}D) AS _ra",
    ]


def _leading_digit_sql() -> str:
    cases = " ".join(
        f"WHEN _pair{i} >= 8 THEN _pair{i} >> 3 WHEN _pair{i} > 0 THEN _pair{i}"
        for i in _DIGIT_PAIRS
    )
    return f"CASE {cases} ELSE 0 END"


def _pair_shift(pair_index: int) -> int:
    return cells.digit_shift(2 * pair_index + 2)


def _with_lon_lat(points: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` for the point at ``_x``, ``_y``, ``_height`` in the globe-centred frame of ``_face``."""
    x, y, z = (
        f"(_height * get(_axes, {i}) + _x * get(_axes, {3 + i}) + _y * get(_axes, {6 + i}))"
        for i in range(3)
    )
    return with_columns_evaluated_once(
        points.selectExpr("*", f"{x} AS _p0", f"{y} AS _p1"),
        lon=expr("degrees(atan2(_p1, _p0))"),
        lat=expr(f"degrees(atan2({z}, sqrt(_p0 * _p0 + _p1 * _p1)))"),
    )


def _encode_cell_id(lattice_points: DataFrame) -> DataFrame:
    """Add each lattice point's H3 id as ``_cell`` by extracting digit pairs and rotating them to the base cell's axes."""
    tables = grid_tables()
    # Spark compiles everything between two generators into one method, and the JVM does not optimise very long methods.
    evaluated = with_columns_evaluated_once(lattice_points, _a=col("_a"), _b=col("_b"))
    exprs, a, b = [], "_a", "_b"
    for i in reversed(_DIGIT_PAIRS):
        exprs += [
            f"{_lookup_sql(tables.residue_pairs, f'int(7 * pmod({a}, 7) + pmod({b}, 7))')} AS _pair{i}",
            f"({a} - {_lookup_sql(tables.pair_offsets[:, 0], f'_pair{i}')}) DIV 7 AS _a{i}",
            f"({b} - {_lookup_sql(tables.pair_offsets[:, 1], f'_pair{i}')}) DIV 7 AS _b{i}",
        ]
        a, b = f"_a{i}", f"_b{i}"
    lookup_index = (
        f"int(((_face * 5 + {a} + 2) * 5 + {b} + 2) * 7 + {_leading_digit_sql()})"
    )
    exprs.append(
        f"{_lookup_sql(tables.bases @ (8, 1), lookup_index)} AS _base_and_turns"
    )
    bit_fields = [
        f"{cells.id_template(cells.RESOLUTION)}L",
        f"(bigint(_base_and_turns >> 3) << {cells.BASE_CELL_SHIFT})",
    ] + [
        f"(bigint({_lookup_sql(tables.turned_pairs, f'(_base_and_turns & 7) * 64 + _pair{i}')}) << {_pair_shift(i)})"
        for i in _DIGIT_PAIRS
    ]
    return with_columns_evaluated_once(
        evaluated.selectExpr("*", *exprs), _cell=expr(" | ".join(bit_fields))
    )


def _with_face_coordinates(df: DataFrame) -> DataFrame:
    """Decode ``_cell`` to a ``_face`` and a centre ``_flat_x``, ``_flat_y`` in its plane. Invalid ids are dropped."""
    tables = grid_tables()
    face, base_a, base_b, rotations = (
        _lookup_sql(column, "_entry") for column in tables.origins.T
    )

    def offset_sql(axis: int) -> str:
        return " + ".join(
            f"{_lookup_sql(tables.pair_offsets[:, axis], f'_pair{i}')} * {7 ** (_DIGIT_PAIRS[-1] - i)}"
            for i in _DIGIT_PAIRS
        )

    return df.filter(cells.is_valid(col("_cell"))).selectExpr(
        "*",
        *(f"int(_cell >> {_pair_shift(i)} & 63) AS _pair{i}" for i in _DIGIT_PAIRS),
        f"int(_cell >> {cells.BASE_CELL_SHIFT} & 127) * 7 + {_leading_digit_sql()} AS _entry",
        f"{face} AS _face",
        _axes_step(),
        f"{rotations} * pi() / 3 AS _angle",
        f"{offset_sql(0)} AS _da",
        f"{offset_sql(1)} AS _db",
        f"""{_STEPS_PER_BASE} * ({base_a} - {base_b} / 2)
            + cos(_angle) * (_da - _db / 2) - sin(_angle) * _db * {_SIN_60!r}D AS _flat_x""",
        f"""{_STEPS_PER_BASE * _SIN_60!r}D * {base_b}
            + sin(_angle) * (_da - _db / 2) + cos(_angle) * _db * {_SIN_60!r}D AS _flat_y""",
    )


def _folding_steps(x: str, y: str) -> list[str]:
    """Return SQL expressions that fold a point in a face's plane onto the adjacent face if it lies beyond an edge."""

    def correction_sql(component: str) -> str:
        return " + ".join(
            f"_over{i} * {getattr(n, component) * (1 - FOLD_COS)!r}D"
            for i, n in enumerate(EDGE_NORMALS)
        )

    return [
        *(
            f"greatest({x} * {n.real!r}D + {y} * {n.imag!r}D - {_STEPS_PER_BASE}, 0D) AS _over{i}"
            for i, n in enumerate(EDGE_NORMALS)
        ),
        f"{x} - ({correction_sql('real')}) AS _x",
        f"{y} - ({correction_sql('imag')}) AS _y",
        f"{_HEIGHT!r}D - {FOLD_SIN!r}D * (_over0 + _over1 + _over2) AS _height",
    ]


def cell_centers(df: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon``, the centre of cell ``h3_index``. Rows without a valid resolution-8 id are dropped."""
    centres = _with_face_coordinates(
        with_columns_evaluated_once(df, _cell=cells.hex_to_long("h3_index"))
    )
    points = centres.selectExpr("*", *_folding_steps("_flat_x", "_flat_y"))
    return _with_lon_lat(points).select(*df.columns, "lat", "lon")


def adjacent_cells(df: DataFrame) -> DataFrame:
    """Return one row per numeric ``cell`` id and ``neighbour``, with the neighbour's centre as ``lon``, ``lat``.

    ``direction`` increases counter-clockwise. Neighbours are one lattice step away, so no geometry or shuffle is needed.
    """
    centres = _with_face_coordinates(with_columns_evaluated_once(df, _cell=col("cell")))
    directions = centres.selectExpr(
        *df.columns,
        "_axes",
        "_flat_x",
        "_flat_y",
        "explode(sequence(0, 5)) AS direction",
    )
    points = directions.selectExpr(
        "*",
        "_flat_x + cos(direction * pi() / 3) AS _next_x",
        "_flat_y + sin(direction * pi() / 3) AS _next_y",
        *_folding_steps("_next_x", "_next_y"),
        # A pentagon lies on a vertex of its face and has no neighbour in the direction that crosses both edges.
        "int(_over0 > 0.1) + int(_over1 > 0.1) + int(_over2 > 0.1) < 2 AS _is_cell",
    )
    neighbours = with_columns_evaluated_once(
        _with_lon_lat(points), _is_cell=col("_is_cell")
    ).filter("_is_cell")
    indexed = _encode_cell_id(
        _nearest_lattice_point(
            neighbours.select(*df.columns, "direction", "lon", "lat"), "lon", "lat"
        )
    )
    return indexed.select(
        *df.columns, col("_cell").alias("neighbour"), "direction", "lon", "lat"
    )


def _nearest_lattice_point(points: DataFrame, lon: str, lat: str) -> DataFrame:
    in_range = f"abs({lon}) <= 360 AND abs({lat}) <= 90"
    dot_products = [
        f"_v0 * {x!r}D + _v1 * {y!r}D + _v2 * {z!r}D"
        for x, y, z in grid_tables().axes[:, 0].tolist()
    ]
    return points.selectExpr(
        "*",
        f"IF({in_range}, {lat}, NULL) AS _lat",
        *_vector_steps(lon, "_lat"),
        f"array({', '.join(dot_products)}) AS _closeness",
        "int(array_position(_closeness, array_max(_closeness))) - 1 AS _face",
        _axes_step(),
        *_along_steps(),
        *_projection_steps(),
        # Cube rounding: of a, b and a - b, derive the one with the largest rounding error from the other two.
        "array(abs(rint(_ra) - _ra), abs(rint(_rb) - _rb), abs(rint(_ra - _rb) - (_ra - _rb))) AS _errors",
        "array_position(_errors, array_max(_errors)) AS _worst",
        "bigint(IF(_worst = 1, rint(_rb) + rint(_ra - _rb), rint(_ra))) AS _a",
        "bigint(IF(_worst = 2, rint(_ra) - rint(_ra - _rb), rint(_rb))) AS _b",
    )


def index_points(points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add ``h3_index``, the cell containing each point, or null for missing, non-finite or out-of-range coordinates."""
    indexed = _encode_cell_id(_nearest_lattice_point(points, lon, lat))
    return indexed.select(*points.columns, cells.long_to_hex("_cell").alias("h3_index"))


def with_cell_ids(shapes: DataFrame) -> DataFrame:
    """Add the ``h3_index`` of each cell-sized ``geometry`` centred at ``lon``, ``lat``, without a shuffle.

    The id is that of the cell containing ``lon``, ``lat`` if the cell's centre is strictly inside the geometry, and
    null otherwise. Shapes that could contain another cell's centre are flagged ``oversize``; resolve their ids with
    :func:`with_oversize_ids`.
    """
    shape_centres = shapes.selectExpr("*", "lon AS _own_lon", "lat AS _own_lat")
    nearest_cells = _encode_cell_id(_nearest_lattice_point(shape_centres, "lon", "lat"))
    candidates = _with_lon_lat(
        nearest_cells.selectExpr("*", *_PLANE_STEPS)
    ).withColumns(
        {
            "lon": expr("lon + 360 * rint((_own_lon - lon) / 360)"),
            "_edges": geometry.edges("geometry"),
            "_shrink": cos(radians("lat")),
        }
    )
    exceeds_radius = (
        f"pow((v[0] - lon) * _shrink, 2) + pow(v[1] - lat, 2) > {_OWN_DEGREES**2!r}D"
    )
    return candidates.withColumns(
        {
            "h3_index": when(
                geometry.contains_point("_edges", "lon", "lat"),
                cells.long_to_hex("_cell"),
            ),
            "oversize": expr(
                f"exists(flatten(flatten(geometry)), v -> {exceeds_radius})"
            ),
            "lon": col("_own_lon"),
            "lat": col("_own_lat"),
        }
    ).select(*shapes.columns, "h3_index", "oversize")


def with_oversize_ids(
    indexed: DataFrame, shapes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Resolve the ids of ``oversize`` rows from their ``geometry`` in ``shapes``. Other rows bypass the join."""
    resolved = (
        indexed.filter("oversize")
        .drop("h3_index")
        .join(index_hexagons(shapes, keys), list(keys), "left")
    )
    return indexed.filter("oversize IS NOT TRUE").unionByName(resolved)


def _centers_in_boxes(boxes: DataFrame) -> DataFrame:
    """Return one row per bounding box and lattice point inside it, with the point's ``lon`` and ``lat``.

    Each box ``(min_lon, min_lat, max_lon, max_lat)`` is enclosed in a bounding circle, which is projected onto every
    face it may intersect to bound the lattice coordinates.
    """
    limit = 2 * _STEPS_PER_BASE
    max_lon_scale = "cos(radians(greatest(min_lat, -max_lat, 0D)))"
    edge_projections = ", ".join(
        f"_w1 * {normal.real!r}D + _w2 * {normal.imag!r}D" for normal in EDGE_NORMALS
    )
    faces = (
        boxes.selectExpr(
            "*",
            *_vector_steps("(min_lon + max_lon) / 2", "(min_lat + max_lat) / 2"),
            f"radians(hypot(max_lat - min_lat, (max_lon - min_lon) * {max_lon_scale})) / 2 + 1e-9 AS _radius",
        )
        .selectExpr("*", f"explode(sequence(0, {len(FACES) - 1})) AS _face")
        .selectExpr("*", _axes_step(), *_along_steps())
        .filter(
            f"greatest({edge_projections}) - {BASE_SPACING!r}D * _w0 <= {math.hypot(1, BASE_SPACING)!r}D * _radius"
        )
    )
    # The projection's scale factor is at most 1 / cos^2 of the angle from the face's centre.
    projected_radius = (
        f"_radius * {_HEIGHT / _SIN_60!r}D / pow(greatest(_w0 - _radius, 1e-6), 2)"
    )

    def range_sql(centre: str) -> str:
        lower = f"greatest(ceil({centre} - _reach), {-limit})"
        upper = f"least(floor({centre} + _reach), {limit})"
        return f"IF({lower} <= {upper}, sequence({lower}, {upper}), NULL)"

    bounds = [
        _lookup_sql(limit + owns_edge, "_face")
        for owns_edge in grid_tables().owns_edge.T
    ]
    lattice_points = (
        faces.selectExpr(
            *boxes.columns,
            "_face",
            "_axes",
            *_projection_steps(),
            f"{projected_radius} AS _reach",
        )
        .selectExpr("*", f"explode({range_sql('_ra')}) AS _a")
        .selectExpr(
            *boxes.columns, "_face", "_axes", "_a", f"explode({range_sql('_rb')}) AS _b"
        )
        .filter(
            f"_a + _b < {bounds[0]} AND _b - 2 * _a < {bounds[1]} AND _a - 2 * _b < {bounds[2]}"
        )
        .selectExpr("*", *_PLANE_STEPS)
    )
    return _with_lon_lat(lattice_points).filter(
        "least(lon - min_lon, max_lon - lon, lat - min_lat, max_lat - lat) >= 0"
    )


def index_hexagons(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(*keys, h3_index)`` per small ``geometry``: the lowest-id cell whose centre is strictly inside, if any."""
    boxes = with_columns_evaluated_once(
        shapes.select(
            *keys,
            geometry.edges("geometry").alias("edges"),
            explode("geometry").alias("piece"),
        ),
        box=struct(*geometry.bounds("array(piece)", "lon", "lat")),
    )
    contained = _centers_in_boxes(boxes.select(*keys, "edges", "box.*")).filter(
        geometry.contains_point("edges", "lon", "lat")
    )
    return (
        _encode_cell_id(contained)
        .groupBy(*keys)
        .agg(cells.long_to_hex(F.min("_cell")).alias("h3_index"))
    )


def polyfill(
    shapes: DataFrame, keys: Sequence[str], tile_degrees: float = POLYFILL_TILE_DEGREES
) -> DataFrame:
    """Return ``(*keys, h3_index)`` for every cell whose centre is strictly inside a ``geometry`` (even-odd rule).

    Shapes are split into tiles of a few dozen cells, which are repartitioned before being filled. This distributes
    a large shape across the cluster and skips the empty space between its polygons.
    """
    tile_size = f"{tile_degrees!r}D"
    tiles = (
        tile_shapes(shapes, keys, tile_degrees)
        .repartition(*keys, "tile_x", "tile_y")
        .selectExpr(
            "*",
            f"(tile_x - 1e-6) * {tile_size} AS min_lon",
            f"(tile_y - 1e-6) * {tile_size} AS min_lat",
            f"(tile_x + 1 + 1e-6) * {tile_size} AS max_lon",
            f"(tile_y + 1 + 1e-6) * {tile_size} AS max_lat",
        )
    )
    contained = (
        _centers_in_boxes(tiles)
        .filter(
            f"{tile_index_sql('lon', tile_degrees)} = tile_x AND {tile_index_sql('lat', tile_degrees)} = tile_y"
        )
        .filter(within_tile())
    )
    return _encode_cell_id(contained).select(
        *keys, cells.long_to_hex("_cell").alias("h3_index")
    )
