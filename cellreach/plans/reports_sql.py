"""DuckDB SQL equivalents of the queries in :mod:`cellreach.plans.reports`."""

from cellreach.config import CONTIGUOUS_STATES
from cellreach.plans.assignment_sql import ENRICH_BOUNDARIES
from cellreach.plans.hotspots_sql import LOAD_EXPLORER_SNAPSHOTS
from cellreach.plans.inputs_sql import (
    COVERED,
    SHARED_CTES,
    ancestor,
    merged_signals,
    people,
    percent,
)
from cellreach.plans.survey_sql import RUN_MAPPERS_SURVEY

_SUMS = f"{people(COVERED)} AS covered, sum(population)::BIGINT AS total"
_PERCENT = f"{percent('covered', 'total')} AS percent"
_POPULATION_BY_STATUS = f"""
    {people()} AS total,
    {people("cell IN (SELECT h3_index FROM signals)")} AS surveyed,
    {people("cell IN (SELECT h3_index FROM covered_cells)")} AS covered"""


def _ranked(query: str, partition_clause: str = "") -> str:
    return f"SELECT *, (rank() OVER ({partition_clause} ORDER BY percent DESC NULLS LAST))::INTEGER AS place FROM ({query})"


def region_stats_sql(signals: str) -> str:
    return f"""
        SELECT *, {percent("pop_cover", "pop_total")} AS percent
        FROM (SELECT label AS region, count(*) AS h3_indices, min(update_time) AS earliest_update_time,
                     max(update_time) AS latest_update_time, sum(population)::BIGINT AS pop_total,
                     {people(COVERED)} AS pop_cover
              FROM (SELECT *, unnest([region, 'total']) AS label FROM region_cells JOIN {signals} USING (h3_index))
              GROUP BY label)"""


REGION_STATS = f"{SHARED_CTES} {region_stats_sql('signals')}"

COVERAGE_BY_DIV1 = SHARED_CTES + _ranked(
    f"""SELECT region, div1_code, div1_name, covered, total, {_PERCENT}
        FROM (SELECT region, div1_code, {_SUMS} FROM area_cells GROUP BY ALL)
        JOIN (SELECT region, IF(region = 'usa', abbr, code) AS div1_code,
                     min(IF(region = 'europe', country_names.name, admin_areas.name)) AS div1_name
              FROM admin_areas LEFT JOIN country_names USING (code) WHERE layer = 'div1' GROUP BY ALL)
          USING (region, div1_code)
        WHERE div1_name IS NOT NULL""",
    "PARTITION BY region",
)

COVERAGE_BY_DIV1_GEO = f"""
    SELECT report.*, geography, len(string_split(geography, ',')) AS vertex_count
    FROM ({COVERAGE_BY_DIV1}) AS report
    JOIN admin_areas AS area
      ON area.layer = 'div1' AND area.region = report.region AND IF(area.region = 'usa', abbr, code) = div1_code
    QUALIFY row_number() OVER (PARTITION BY area.region, div1_code ORDER BY name, area_id) = 1"""

COVERAGE_BY_DIV2 = SHARED_CTES + _ranked(
    f"""SELECT region, sums.div1_code, div2_code, div2_name, div1_name, covered, total, {_PERCENT}
        FROM (SELECT region, div2_code, min(div1_code) AS div1_code, {_SUMS} FROM area_cells GROUP BY ALL) AS sums
        LEFT JOIN ({ENRICH_BOUNDARIES}) USING (region, div2_code)""",
    "PARTITION BY region",
)

COVERAGE_USA_CANADA = _ranked(f"""
    SELECT region, div1_code AS spt_id, div1_name AS spt_name, percent
    FROM ({COVERAGE_BY_DIV1}) WHERE region IN ('usa', 'canada')""")

COVERAGE_BY_COUNTRY = SHARED_CTES + _ranked(f"""
    SELECT div1_code AS code, div1_name AS country, covered, total, percent
    FROM ({COVERAGE_BY_DIV1}) WHERE region = 'europe'
    UNION ALL
    SELECT *, {_PERCENT}
    FROM (SELECT region, country, (sum(population) FILTER ({COVERED}))::BIGINT AS covered,
                 sum(population)::BIGINT AS total
          FROM (VALUES ('usa', 'USA'), ('canada', 'Canada'), ('australia', 'Australia')) AS whole(region, country)
          LEFT JOIN area_cells USING (region)
          GROUP BY ALL)""")

CONTIGUOUS_STATES_COVERAGE = f"""
    WITH states AS (
      SELECT div1_code AS state, covered, total
      FROM ({COVERAGE_BY_DIV1}) WHERE region = 'usa' AND div1_code IN {tuple(CONTIGUOUS_STATES)})
    SELECT *, {_PERCENT}
    FROM (FROM states
          UNION ALL SELECT 'total', coalesce(sum(covered), 0)::BIGINT, coalesce(sum(total), 0)::BIGINT FROM states)"""

WORLD_COVERAGE_BY_COUNTRY = f"""{SHARED_CTES}
    SELECT *, {_PERCENT}
    FROM (SELECT gid_0, min(name_0) AS name_0 FROM world_areas GROUP BY ALL)
    JOIN (SELECT gid_0, {_POPULATION_BY_STATUS}
          FROM (SELECT DISTINCT gid_0, h3_index AS cell, population FROM world_geopop) GROUP BY gid_0) USING (gid_0)"""

COVERAGE_BY_LAND_AREA = f"""{SHARED_CTES}
    SELECT region, div1_code, coalesce(sum(weight) FILTER ({COVERED}), 0) AS covered_km2, sum(weight) AS total_km2,
           100 * covered_km2 / total_km2 AS percent
    FROM (SELECT DISTINCT * EXCLUDE (div2_code) FROM area_cells)
    JOIN (SELECT id AS h3_index, area * 111.32 * 111.32 * cos(radians(lat)) AS weight FROM cell_masses) USING (h3_index)
    GROUP BY region, div1_code"""

COVERAGE_BY_PARENT_CELL = f"""{SHARED_CTES}
    SELECT {ancestor("cell", "resolution")} AS h3_index, resolution, count(*) AS cells, {_POPULATION_BY_STATUS}
    FROM (SELECT h3_index AS cell, population, unnest([3, 4, 5, 6, 7]) AS resolution FROM population_grid)
    GROUP BY 1, 2"""

SIGNAL_AGREEMENT = f"""{SHARED_CTES}
    SELECT *, population / nullif(sum(population) OVER (PARTITION BY region), 0) AS share
    FROM (SELECT region, category, count(*) AS cells, {people()} AS population
          FROM (SELECT *, CASE WHEN explorer_coverage AND mappers_coverage THEN 'both'
                               WHEN explorer_coverage THEN 'explorer_only' WHEN mappers_coverage THEN 'mappers_only'
                               WHEN NOT mappers_coverage THEN 'neither'
                               WHEN h3_index IN (SELECT h3_index FROM covered_cells) THEN 'unsurveyed_hotspot'
                               ELSE 'unsurveyed' END AS category
                FROM region_cells LEFT JOIN signals USING (h3_index))
          GROUP BY ALL)"""

STRICT_COVERAGE = f"""{SHARED_CTES},
    solid AS (
      SELECT h3_index FROM (SELECT h3_index, fetched_at, unnest(uplinks) AS uplink FROM responses)
      WHERE try_cast(uplink ->> '$.rssi' AS INTEGER) >= -110
        AND try_cast(uplink ->> '$.timestamp' AS TIMESTAMPTZ) >= fetched_at - INTERVAL 720 HOURS
      UNION SELECT location_hex FROM newest_entries WHERE online)
    SELECT region, {people()} AS total,
           {people("mappers_coverage OR h3_index IN (SELECT location_hex FROM newest_entries)")} AS covered,
           {people("h3_index IN (FROM solid)")} AS covered_strict
    FROM region_cells JOIN verdicts USING (h3_index)
    GROUP BY region"""

PUBLISH_VIEWS = f"""{SHARED_CTES},
    div1 AS (FROM ({COVERAGE_BY_DIV1})),
    regions(region, div1_view, div2_view) AS (VALUES
      ('usa', 'state_name', 'county'), ('europe', 'country', 'nuts_level_2_geo'),
      ('canada', 'province', 'census_division_geo'), ('australia', 'state', 'local_government_area_geo'))
    SELECT 'most_recent_explorer' AS view_name, count(*) AS row_count FROM newest_snapshot
    UNION ALL SELECT 'most_recent_mappers', count(*) FROM newest_probes
    UNION ALL SELECT 'most_recent', count(*) FROM region_cells JOIN signals USING (h3_index)
    UNION ALL SELECT 'covered_hexes', count(*) FROM covered_cells
    UNION ALL SELECT 'region_stats', count(*) FROM ({region_stats_sql("signals")})
    UNION ALL SELECT 'geopop_coverage_' || region, count(h3_index)
              FROM regions LEFT JOIN area_cells USING (region) GROUP BY 1
    UNION ALL SELECT 'div1_' || region || '_by_' || div1_view, count(div1_code)
              FROM regions LEFT JOIN div1 USING (region) GROUP BY 1
    UNION ALL SELECT 'div2_' || region || '_by_' || div2_view, count(DISTINCT div2_code)
              FROM regions LEFT JOIN area_cells USING (region) GROUP BY 1
    UNION ALL SELECT 'div1_usa_canada_by_state_province', count(*) FROM div1 WHERE region IN ('usa', 'canada')
    UNION ALL SELECT 'div0_global_by_country', 3 + count(*) FROM div1 WHERE region = 'europe'"""

REFRESH_COVERAGE = f"""{SHARED_CTES},
    explorer_after AS (FROM explorer_updates UNION ALL FROM ({LOAD_EXPLORER_SNAPSHOTS})),
    mappers_after AS (FROM mappers_updates UNION ALL SELECT * EXCLUDE (reason) FROM ({RUN_MAPPERS_SURVEY}))
    FROM ({region_stats_sql(merged_signals("explorer_after", "mappers_after"))})
    LEFT JOIN (SELECT region, percent AS percent_before FROM ({region_stats_sql("signals")})) USING (region)"""
