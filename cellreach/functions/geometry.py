"""Planar geometry measurements. Functions take input columns by name."""

from pyspark.sql import Column
from pyspark.sql.functions import array_size, expr, flatten


def ring_count(geometry_col: str) -> Column:
    """Count the exterior and interior rings."""
    return array_size(flatten(geometry_col))


def vertex_count(geometry_col: str) -> Column:
    """Count the stored vertices, including closing vertices."""
    return array_size(flatten(flatten(geometry_col)))


def bounds(geometry_col: str, x_suffix: str = "x", y_suffix: str = "y") -> list[Column]:
    """Return the bounding box as ``min_<x_suffix>``, ``min_<y_suffix>``, ``max_<x_suffix>`` and ``max_<y_suffix>``."""
    return [
        expr(
            f"array_{bound}(transform(flatten(flatten({geometry_col})), v -> v[{axis}])) AS {bound}_{suffix}"
        )
        for bound in ("min", "max")
        for axis, suffix in enumerate((x_suffix, y_suffix))
    ]


def close_rings(geometry_col: str) -> Column:
    """Close each open ring by appending its first vertex."""
    return expr(
        f"""
        transform({geometry_col}, piece -> transform(piece, ring ->
          IF(ring[0] = element_at(ring, -1), ring, concat(ring, slice(ring, 1, 1)))))"""
    )


def edges(geometry_col: str) -> Column:
    """Return all ring edges as ``(x1, y1, x2, y2)`` with ``y1 <= y2``. Open rings are treated as closed."""
    return expr(
        f"""
        flatten(transform(flatten({geometry_col}), ring ->
          zip_with(ring, concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)), (p, q) ->
            IF(p[1] <= q[1], struct(p[0] AS x1, p[1] AS y1, q[0] AS x2, q[1] AS y2),
                             struct(q[0] AS x1, q[1] AS y1, p[0] AS x2, p[1] AS y2)))))"""
    )


def contains_point(
    edges_col: str, x: str, y: str, initial_parity: str = "false"
) -> Column:
    """Return whether a point is strictly inside a polygon, using ray casting with the even-odd rule.

    Each of the :func:`edges` contributes a sign: -1 if the ray east from the point crosses it, 0 if the point is
    on it. ``initial_parity`` is a SQL boolean that is true if an odd number of crossings was counted elsewhere.
    """
    return expr(f"""
        aggregate({edges_col}, IF({initial_parity}, -1D, 1D), (sign, e) -> IF({y} < e.y1 OR {y} > e.y2, sign, CASE
          WHEN {x} > e.x1 AND {x} > e.x2 THEN sign
          WHEN {x} < e.x1 AND {x} < e.x2 THEN IF({y} < e.y2, -sign, sign)
          WHEN {y} < e.y2 THEN sign * signum((e.y2 - e.y1) * ({x} - e.x1) - (e.x2 - e.x1) * ({y} - e.y1))
          WHEN {x} = e.x2 OR e.y1 = e.y2 THEN 0D
          ELSE sign END)) < 0""")


def mass(geometry_col: str) -> Column:
    """Return the area (excluding holes) and centroid of a valid geometry as the struct ``(area, lon, lat)``.

    Winding order does not matter. The shoelace sums are computed relative to the first vertex to avoid
    losing floating-point precision for small geometries far from the origin.
    """
    x0, y0 = (f"get({geometry_col}, 0)[0][0][{axis}]" for axis in (0, 1))
    ring_sums_sql = f"""
        aggregate(
          transform(ring, v -> struct(v[0] - {x0} AS x, v[1] - {y0} AS y)),
          struct(element_at(ring, -1)[0] - {x0} AS x, element_at(ring, -1)[1] - {y0} AS y,
                 0D AS area, 0D AS mx, 0D AS my),
          (s, v) -> struct(v.x AS x, v.y AS y,
                           s.area + (s.x * v.y - v.x * s.y) AS area,
                           s.mx + (s.x * v.y - v.x * s.y) * (s.x + v.x) AS mx,
                           s.my + (s.x * v.y - v.x * s.y) * (s.y + v.y) AS my),
          s -> struct(signum(s.area) * IF(ring_no = 0, 1, -1) AS sign, s.area AS area, s.mx AS mx, s.my AS my))"""
    return expr(f"""
        aggregate(
          flatten(transform({geometry_col}, piece -> transform(piece, (ring, ring_no) -> {ring_sums_sql}))),
          struct(0D AS area, 0D AS mx, 0D AS my),
          (s, r) -> struct(s.area + r.sign * r.area AS area, s.mx + r.sign * r.mx AS mx, s.my + r.sign * r.my AS my),
          s -> struct(s.area / 2 AS area,
                      {x0} + try_divide(s.mx, 3 * s.area) AS lon,
                      {y0} + try_divide(s.my, 3 * s.area) AS lat))""")
