"""Point-in-polygon join implemented as an equi-join on square tiles.

Each shape is split into the tiles it intersects. A tile row holds only the edges that pass through
the tile, plus a parity bit that summarises the rest of the boundary. A point is therefore tested against a few
edges regardless of the shape's size, and against none in interior tiles.

The parity bit comes from ray casting (the even-odd rule) with an L-shaped ray: east from the point to the tile's
east side, then north along that side. Whether an edge north of the tile crosses the second segment does not depend
on the point's position in the tile, so those crossings are a running sum down each column of tiles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from cellreach.functions import geometry
from cellreach.operators.columns import estimate_input_bytes, select_sql

COARSEST_TILE_DEGREES = 1 / 2
FINEST_TILE_DEGREES = 1 / 16
_COARSE_SHAPES_BYTES = 16 * 1024 * 1024


def choose_tile_degrees(shapes: DataFrame) -> float:
    """Choose a tile size, halving it as the input size quadruples so that tile count scales with vertex count."""
    degrees = COARSEST_TILE_DEGREES
    size_bytes = estimate_input_bytes(shapes)
    while size_bytes > _COARSE_SHAPES_BYTES and degrees > FINEST_TILE_DEGREES:
        degrees, size_bytes = degrees / 2, size_bytes / 4
    return degrees


def tile_index_sql(coordinate: str, tile_degrees: float) -> str:
    """Build SQL for a coordinate's tile column or row index, clamping out-of-range values to the outermost tiles."""
    clamped = f"CASE WHEN {coordinate} > 181D THEN 181D WHEN {coordinate} < -181D THEN -181D ELSE {coordinate} END"
    return f"int(floor({clamped} * {1 / tile_degrees!r}D))"


def tile_shapes(
    shapes: DataFrame, keys: Sequence[str], tile_degrees: float
) -> DataFrame:
    """Split ``(*keys, geometry)`` rows into ``(*keys, tile_x, tile_y, odd, edges, exits)`` rows.

    Open rings are closed. ``edges`` start at their southern endpoint; ``exits`` holds the latitude of each endpoint
    east of the tile; ``odd`` is the parity of the crossings north of the tile.
    """

    def tile_sql(coordinate: str) -> str:
        return tile_index_sql(coordinate, tile_degrees)

    def padded_lat_sql(sign: str) -> str:
        """Build SQL for an edge's latitude just before it enters (-) or just after it leaves (+) a tile column."""
        x = f"(tile_x + 0.5D {sign} signum(x2 - x1) * 0.500001D) * {tile_degrees!r}D"
        return f"y1 + try_divide({x} - x1, x2 - x1) * (y2 - y1) {sign} 1e-9"

    key_cols = ", ".join(keys)
    edges_sql = f"""
        SELECT {key_cols}, IF(p[1] <= q[1], p[0], q[0]) AS x1, least(p[1], q[1]) AS y1,
               IF(p[1] <= q[1], q[0], p[0]) AS x2, greatest(p[1], q[1]) AS y2
        FROM {{shapes}}
        LATERAL VIEW explode(flatten(geometry)) AS ring
        LATERAL VIEW inline(arrays_zip(ring, concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)))) step AS p, q
        WHERE p[0] != q[0] OR p[1] != q[1]"""
    tile_columns_sql = f"""
        SELECT * FROM (SELECT *, {tile_sql("x1")} AS tile_x1, {tile_sql("x2")} AS tile_x2 FROM ({edges_sql}))
        LATERAL VIEW explode(sequence(tile_x1, tile_x2)) AS tile_x"""
    crosses_east_side = "tile_x < greatest(tile_x1, tile_x2)"
    boundary_tiles_sql = f"""
        SELECT {key_cols}, tile_x, outline_y, collect_list(edge) AS edges, collect_list(exit) AS exits,
               count_if(crosses) AS crossings
        FROM (SELECT {key_cols}, tile_x, outline_y, struct(x1, y1, x2, y2) AS edge,
                     IF({crosses_east_side}, IF(x1 > x2, y1, y2), NULL) AS exit,
                     {crosses_east_side} AND outline_y = south AS crosses
              FROM (SELECT *, {tile_sql("enters_at")} AS south, {tile_sql("leaves_at")} AS north
                    FROM (SELECT *, IF(tile_x = tile_x1, y1, greatest(y1, {padded_lat_sql("-")})) AS enters_at,
                                 IF(tile_x = tile_x2, y2, least(y2, {padded_lat_sql("+")})) AS leaves_at
                          FROM ({tile_columns_sql})))
              LATERAL VIEW explode(sequence(south, north)) AS outline_y)
        GROUP BY {key_cols}, tile_x, outline_y"""
    north_to_south_window = f"PARTITION BY {key_cols}, tile_x ORDER BY outline_y DESC"
    # After an odd number of crossings, all tiles down to the next boundary tile are interior.
    all_tiles_sql = f"""
        SELECT {key_cols}, tile_x, tile_y,
               tile_y < outline_y OR (crossed - crossings) % 2 = 1 AS odd,
               IF(tile_y = outline_y, edges, array()) AS edges,
               IF(tile_y = outline_y, exits, array()) AS exits
        FROM (SELECT *, sum(crossings) OVER ({north_to_south_window} ROWS UNBOUNDED PRECEDING) AS crossed,
                     lead(outline_y) OVER ({north_to_south_window}) AS next_y
              FROM ({boundary_tiles_sql}))
        LATERAL VIEW explode(sequence(outline_y, IF(crossed % 2 = 1, next_y + 1, outline_y))) AS tile_y"""
    return select_sql(all_tiles_sql, shapes=shapes)


def within_tile() -> Column:
    """Return whether ``(lon, lat)``, a point in the tile of a :func:`tile_shapes` row, is strictly inside its shape."""
    parity = "aggregate(exits, odd, (flipped, y) -> flipped != (y > lat))"
    return when(expr("size(edges) = 0"), True).otherwise(
        geometry.contains_point("edges", "lon", "lat", parity)
    )


def join_within(
    points: DataFrame,
    shapes: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tile_degrees: float | None = None,
) -> DataFrame:
    """Join each point to every shape that strictly contains it, returning the point's columns and the shape's ``keys``.

    ``points`` has ``lon`` and ``lat``; ``shapes`` has a ``geometry`` and is unique on ``keys``. A point on an edge
    or in a hole is outside. With ``how="left"`` an unmatched point keeps one row with null keys.

    Each point maps to one tile, so tiling adds no duplicates. No join strategy is forced: Spark broadcasts a side only
    if it is small, and otherwise splits dense tiles using its skew join handling.
    """
    tile_degrees = tile_degrees or choose_tile_degrees(shapes)
    same_tile = expr(
        f"{tile_index_sql('lon', tile_degrees)} = tile_x AND {tile_index_sql('lat', tile_degrees)} = tile_y"
    )
    tiles = tile_shapes(shapes, keys, tile_degrees)
    return points.join(tiles, same_tile & within_tile(), how).select(
        *points.columns, *keys
    )
