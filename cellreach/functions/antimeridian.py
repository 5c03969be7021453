"""Antimeridian handling for small longitude/latitude geometries. Functions take input columns by name."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _transform_rings_sql(geometry_col: str, ring_sql: str) -> str:
    return f"transform({geometry_col}, piece -> transform(piece, ring -> {ring_sql}))"


def _unwrap_sql(geometry_col: str) -> str:
    return _transform_rings_sql(
        geometry_col,
        "transform(ring, v -> array(IF(v[0] < 0, v[0] + 360, v[0]), v[1]))",
    )


def crosses(geometry_col: str) -> Column:
    """Return whether any ring crosses the antimeridian: it extends past +/-180 or spans over 180 degrees."""
    return expr(
        f"""
        exists(transform(flatten({geometry_col}), ring -> transform(ring, v -> v[0])),
               x -> greatest(array_max(x) - array_min(x), array_max(x), -array_min(x)) > 180)"""
    )


def unwrap_longitudes(geometry_col: str) -> Column:
    """Add 360 to negative longitudes so that planar measurements work across the antimeridian."""
    return expr(_unwrap_sql(geometry_col))


def cut(geometry_col: str) -> Column:
    """Split a crossing geometry at the antimeridian by clipping each edge. Output rings are open and may be empty."""

    def clip_side_sql(sign: int) -> str:
        shift = 360 if sign > 0 else 0
        clipped_ring_sql = f"""
            array_compact(flatten(zip_with(ring, concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)), (p, q) -> array(
              IF({sign} * (p[0] - 180) >= 0, array(p[0] - {shift}, p[1]), NULL),
              IF((p[0] - 180) * (q[0] - 180) < 0,
                 array(180D - {shift}, p[1] + (180 - p[0]) / (q[0] - p[0]) * (q[1] - p[1])), NULL)))))"""
        return _transform_rings_sql(_unwrap_sql(geometry_col), clipped_ring_sql)

    return expr(f"concat({clip_side_sql(-1)}, {clip_side_sql(1)})")
