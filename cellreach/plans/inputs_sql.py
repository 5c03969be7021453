"""Shared DuckDB SQL expressions and CTEs, which reference the input tables by name.

The statements here and in the other ``*_sql`` modules put readability before performance and use algorithms independent
of the Spark plans: a point is tested against every edge of a polygon, and history is replayed day by day.
"""

from cellreach.functions.cells import PENTAGONS

NOW = "TIMESTAMPTZ '2024-03-01 00:00:00+00'"
COVERED = "(explorer_coverage OR mappers_coverage)"

_NUMBER = r"[-+]?(\d+\.?\d*|\.\d+)(e[-+]?\d+)?"
_RING = rf"\(\s*{_NUMBER}\s+{_NUMBER}\s*(,\s*{_NUMBER}\s+{_NUMBER}\s*)*\)"
_PIECE = rf"\(\s*{_RING}\s*(,\s*{_RING}\s*)*\)"
_PIECES = rf"\(\s*{_PIECE}\s*(,\s*{_PIECE}\s*)*\)"
IS_COMPLETE_WKT = rf"regexp_full_match(wkt, '(?i)\s*(POLYGON\s*{_PIECE}|MULTIPOLYGON\s*{_PIECES})\s*')"


def people(condition: str = "true") -> str:
    """Build SQL that sums population over the rows matching a condition, defaulting to 0."""
    return f"coalesce(sum(population) FILTER ({condition}), 0)::BIGINT"


def percent(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage, rounded half up to one decimal place using integer arithmetic."""
    return f"((2000 * coalesce({numerator}, 0)::HUGEINT + {denominator}) // nullif(2 * {denominator}, 0)) / 10"


def utc_day(timestamp: str) -> str:
    """Build SQL that converts a timestamp to its UTC date."""
    return f"(DATE '1970-01-01' + (epoch_us({timestamp}) // 86400000000)::INTEGER)"


def utc_floor(timestamp: str, seconds: int = 3600) -> str:
    """Build SQL that truncates a timestamp to a UTC interval of ``seconds`` (one hour by default)."""
    return f"to_timestamp(epoch_us({timestamp}) // {seconds}000000 * {seconds})"


def geometry(wkt: str) -> str:
    """Build SQL that parses well-formed WKT into nested coordinate lists."""
    return rf"""
        list_transform(regexp_extract_all({wkt}, '\(\s*\([^()]*\)(\s*,\s*\([^()]*\))*\s*\)'), lambda piece:
          list_transform(regexp_extract_all(piece, '\(([^()]*)\)', 1), lambda ring:
            list_transform(string_split(ring, ','), lambda pair: regexp_extract_all(pair, '\S+')::DOUBLE[])))"""


def edges(geometries: str) -> str:
    """Build SQL that explodes a relation ``(id, geography)`` into one row per polygon edge."""
    return f"""(
        SELECT id, piece_no, ring_no, p[1] AS x1, p[2] AS y1, q[1] AS x2, q[2] AS y2
        FROM (SELECT id, piece_no, ring_no, unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q
              FROM (SELECT id, piece_no, generate_subscripts(piece, 1) AS ring_no, unnest(piece) AS ring
                    FROM (SELECT id, generate_subscripts(pieces, 1) AS piece_no, unnest(pieces) AS piece
                          FROM (SELECT id, {geometry("geography")} AS pieces FROM {geometries})))))"""


def centroids_and_areas(geometries: str) -> str:
    """Build SQL for the centroids and areas ``(id, lon, lat, area)`` of a relation ``(id, geography)``."""
    return f"""(
        SELECT id, sum(weight * x) / sum(weight) AS lon, sum(weight * y) / sum(weight) AS lat, sum(weight) AS area
        FROM (SELECT id, abs(sum(twice)) / 2 * IF(ring_no = 1, 1, -1) AS weight,
                     x0 + sum(twice * (x1 + x2 - 2 * x0)) / 3 / sum(twice) AS x,
                     y0 + sum(twice * (y1 + y2 - 2 * y0)) / 3 / sum(twice) AS y
              FROM (SELECT *, (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0) AS twice
                    FROM (SELECT *, min(x1) OVER (PARTITION BY id) AS x0, min(y1) OVER (PARTITION BY id) AS y0
                          FROM {edges(geometries)}))
              GROUP BY id, piece_no, ring_no, x0, y0)
        GROUP BY id)"""


def points_within(points: str, polygon_edges: str) -> str:
    """Build SQL for a point-in-polygon join of points ``(id, lon, lat)`` with the output of :func:`edges`.

    The query returns ``(point_id, shape_id)`` pairs, excluding points on the polygon's boundary.
    """
    return f"""(
        WITH outline AS MATERIALIZED (FROM {polygon_edges}),
        boxes AS (
          SELECT id, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north FROM outline GROUP BY id),
        near AS MATERIALIZED (
          SELECT point.id AS point_id, boxes.id AS shape_id, lon, lat
          FROM {points} AS point JOIN boxes ON lon BETWEEN west AND east AND lat BETWEEN south AND north)
        SELECT point_id, shape_id
        FROM near JOIN outline ON shape_id = outline.id
        GROUP BY ALL
        HAVING count(*) FILTER ((y1 > lat) != (y2 > lat) AND lon < x1 + (lat - y1) / (y2 - y1) * (x2 - x1)) % 2 = 1
           AND NOT bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
                           AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)
                           AND lat BETWEEN least(y1, y2) AND greatest(y1, y2)))"""


def cell_id_to_int(cell: str) -> str:
    """Build SQL that casts a hexadecimal H3 cell id to an integer."""
    return f"try_cast('0x' || {cell} AS BIGINT)"


def cell_digits(cell: str, resolution: int) -> str:
    """Build SQL that lists an H3 cell's index digits up to the given resolution."""
    return f"list_transform(range(1, {resolution + 1}), lambda r: ({cell_id_to_int(cell)} >> (3 * (15 - r))) & 7)"


def is_valid_cell_id(cell: str, resolution: int) -> str:
    """Build SQL that checks whether a string is a valid H3 cell id at the given resolution."""
    base_cell = f"(({cell_id_to_int(cell)} >> 45) & 127)"
    return f"""coalesce(
        regexp_full_match({cell}, '8{resolution:x}[0-9a-f]{{13}}') AND {base_cell} < 122
        AND list_max({cell_digits(cell, resolution)}) < 7 AND list_min({cell_digits(cell, 15)}[{resolution + 1}:]) = 7
        AND NOT ({base_cell} IN {PENTAGONS}
                 AND coalesce(list_filter({cell_digits(cell, resolution)}, lambda d: d > 0)[1], 0) = 1),
        false)"""


def is_pentagon(cell: str) -> str:
    """Build SQL that checks whether a resolution-8 H3 cell is a pentagon."""
    return f"((({cell_id_to_int(cell)} >> 45) & 127) IN {PENTAGONS} AND list_max({cell_digits(cell, 8)}) = 0)"


def ancestor(cell: str, resolution: int | str) -> str:
    """Build SQL for an H3 cell's ancestor at the given resolution."""
    index_bits = f"({cell_id_to_int(cell)} & ((1::BIGINT << 52) - 1))"
    return f"printf('8%x%013x', {resolution}, {index_bits} | ((1::BIGINT << (3 * (15 - {resolution}))) - 1))"


def json_list(body: str, field: str) -> str:
    """Build SQL that extracts a JSON array field as a list, or null for invalid JSON or a non-array field."""
    return f"""
        CASE WHEN json_valid({body})
             THEN IF(json_type({body}, '$.{field}') = 'ARRAY', json_extract({body}, '$.{field}[*]'), NULL) END"""


def merged_signals(explorer: str, mappers: str) -> str:
    """Build SQL that joins the logs into one row per surveyed cell, with both flags and the older signal's time."""
    return f"""(
        SELECT h3_index, coalesce(listed, false) AS explorer_coverage, coalesce(heard, false) AS mappers_coverage,
               least(probed_at, listed_at) AS update_time
        FROM (SELECT h3_index, bool_or(mappers_coverage) AS heard, max(update_time) AS probed_at
              FROM (FROM {mappers} WHERE h3_index IS NOT NULL
                    QUALIFY update_time = max(update_time) OVER (PARTITION BY h3_index))
              GROUP BY h3_index)
        LEFT JOIN (SELECT h3_index, bool_or(explorer_coverage) AS listed, max(update_time) AS listed_at
                   FROM {explorer} WHERE update_time >= (SELECT {utc_floor("max(update_time)")} FROM {explorer})
                   GROUP BY h3_index) USING (h3_index))"""


SHARED_CTES = f"""
    WITH RECURSIVE
    cell_masses AS (FROM {centroids_and_areas("(SELECT h3_index AS id, geography FROM population_grid)")}),
    div2_edges AS (FROM {edges("(SELECT area_id AS id, geography FROM admin_areas WHERE layer = 'div2')")}),
    geopop AS (
      SELECT area.region, h3_index, IF(area.region = 'usa', parent.abbr, area.parent_code) AS div1_code,
             area.code AS div2_code, population
      FROM {points_within("cell_masses", "div2_edges")}
      JOIN population_grid ON h3_index = point_id
      JOIN admin_areas AS area ON area.area_id = shape_id
      LEFT JOIN admin_areas AS parent
        ON parent.layer = 'div1' AND parent.region = area.region AND parent.code = area.parent_code),
    world_geopop AS (
      SELECT h3_index, world_areas.* EXCLUDE (geography), population
      FROM {points_within("cell_masses", edges("(SELECT uid AS id, geography FROM world_areas)"))}
      JOIN population_grid ON h3_index = point_id
      JOIN world_areas ON uid = shape_id),
    region_cells AS (SELECT DISTINCT region, h3_index, population FROM geopop),
    country_names AS (
      SELECT iso AS code, name FROM countries WHERE iso NOT IN ('UK', 'EL')
      UNION ALL SELECT IF(iso = 'GB', 'UK', 'EL'), name FROM countries WHERE iso IN ('GB', 'GR')),

    newest_snapshot AS (
      FROM explorer_updates WHERE update_time >= (SELECT {utc_floor("max(update_time)")} FROM explorer_updates)),
    last_probes AS (SELECT h3_index, max(update_time) AS last_seen FROM mappers_updates GROUP BY h3_index),
    newest_probes AS (
      SELECT mappers_updates.* FROM mappers_updates JOIN last_probes USING (h3_index) WHERE update_time = last_seen),
    signals AS (FROM {merged_signals("explorer_updates", "mappers_updates")}),
    covered_cells AS (
      SELECT h3_index FROM newest_snapshot WHERE explorer_coverage
      UNION SELECT h3_index FROM newest_probes WHERE mappers_coverage),
    area_cells AS (SELECT geopop.*, explorer_coverage, mappers_coverage FROM geopop JOIN signals USING (h3_index)),
    probe_status AS (SELECT region, h3_index, last_seen FROM region_cells LEFT JOIN last_probes USING (h3_index)),

    parsed_pages AS (
      SELECT page_id, crawl_time, request_cursor, {json_list("body", "data")} AS hotspots,
             CASE WHEN json_valid(body) THEN nullif(body ->> '$.cursor', '') END AS next_cursor
      FROM (SELECT DISTINCT * FROM hotspot_pages)),
    readable_pages AS (FROM parsed_pages WHERE hotspots IS NOT NULL),
    entries AS (
      SELECT page_id, (place - 1)::INTEGER AS entry_no, crawl_time, entry ->> '$.address' AS address,
             try_cast(entry ->> '$.lat' AS DOUBLE) AS lat, try_cast(entry ->> '$.lng' AS DOUBLE) AS lng,
             entry ->> '$.location_hex' AS location_hex, (entry ->> '$.status.online') = 'online' AS online,
             try_cast(entry ->> '$.timestamp_added' AS TIMESTAMPTZ) AS timestamp_added
      FROM (SELECT *, generate_subscripts(hotspots, 1) AS place, unnest(hotspots) AS entry FROM readable_pages)),
    newest_entries AS (FROM entries WHERE crawl_time = (SELECT max(crawl_time) FROM hotspot_pages)),
    newest_hotspots AS (
      FROM newest_entries WHERE address IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY address ORDER BY page_id, entry_no) = 1),

    responses AS (
      SELECT *, len(uplinks)::INTEGER AS uplink_count,
             CASE WHEN len(uplinks) > 0 THEN 'hit' WHEN len(uplinks) = 0 OR status = 500 THEN 'miss'
                  ELSE 'unresolved' END AS outcome
      FROM (SELECT *, IF(status = 200, {json_list("body", "uplinks")}, NULL) AS uplinks,
                   IF({is_valid_cell_id("child_index", 9)}, {ancestor("child_index", 8)}, NULL) AS h3_index
            FROM probe_responses)),
    verdicts AS (
      SELECT h3_index, bool_or(outcome = 'hit') AS mappers_coverage, max(fetched_at) AS update_time
      FROM responses
      WHERE h3_index IS NOT NULL AND outcome != 'unresolved'
      GROUP BY h3_index
      HAVING bool_or(outcome = 'hit') OR count(DISTINCT child_index) = max(IF({is_pentagon("h3_index")}, 6, 7)))
"""
