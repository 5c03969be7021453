"""DuckDB SQL equivalents of the :mod:`cellreach.plans.shapes` queries that need no H3, repair or simplification."""

from cellreach.plans.inputs_sql import (
    IS_COMPLETE_WKT,
    SHARED_CTES,
    geometry,
    centroids_and_areas,
)

GEOMETRY_FROM_WKT = rf"""
    SELECT *, len(geometry)::INTEGER AS piece_count, len(flatten(geometry))::INTEGER AS ring_count,
           len(flatten(flatten(geometry)))::INTEGER AS vertex_count
    FROM (SELECT feature_id,
                 CASE WHEN wkt IS NULL THEN 'missing' WHEN {IS_COMPLETE_WKT} THEN 'ok'
                      WHEN regexp_full_match(wkt, '(?i)\s*(MULTI)?POLYGON\s+EMPTY\s*') THEN 'empty'
                      ELSE 'malformed' END AS status,
                 {geometry(f"IF({IS_COMPLETE_WKT}, wkt, NULL)")} AS geometry
          FROM boundary_features)"""

GEOMETRY_TO_WKT = f"""
    SELECT feature_id, IF(piece_count = 1, 'POLYGON ' || pieces, 'MULTIPOLYGON (' || pieces || ')') AS wkt
    FROM (SELECT *, array_to_string(list_transform(geometry, lambda piece:
                      '(' || array_to_string(list_transform(piece, lambda ring:
                        '(' || array_to_string(list_transform(ring, lambda pair:
                          array_to_string(pair::VARCHAR[]::DECIMAL(30, 6)[], ' ')), ', ') || ')'), ', ') || ')'), ', ')
                    AS pieces
          FROM ({GEOMETRY_FROM_WKT}) WHERE status = 'ok')"""

EXPLODE_PARTS = f"""
    SELECT feature_id, (place - 1)::INTEGER AS piece_no, rings, (len(rings) - 1)::INTEGER AS hole_count,
           len(flatten(rings))::INTEGER AS vertex_count, place - 1 NOT BETWEEN 1 AND 9 AS in_mask
    FROM (SELECT feature_id, generate_subscripts(geometry, 1) AS place, unnest(geometry) AS rings
          FROM ({GEOMETRY_FROM_WKT}))"""

CENTROIDS = f"""{SHARED_CTES}
    SELECT 'cell' AS kind, id AS shape_id, lon, lat, area FROM cell_masses
    UNION ALL
    SELECT 'area', * FROM {centroids_and_areas("(SELECT concat_ws(':', region, layer, code) AS id, geography FROM admin_areas)")}"""
