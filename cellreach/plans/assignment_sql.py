"""DuckDB SQL equivalents of the queries in :mod:`cellreach.plans.assignment`."""

from cellreach.plans.ingest_sql import INGEST_COUNTY_TABLE
from cellreach.plans.inputs_sql import SHARED_CTES, edges, people, points_within

BUILD_GEOPOP = f"{SHARED_CTES} FROM geopop"

BUILD_WORLD_GEOPOP = f"{SHARED_CTES} FROM world_geopop"

ENRICH_BOUNDARIES = f"""{SHARED_CTES}
    SELECT area.region, area.code AS div2_code, area.name AS div2_name,
           IF(area.region = 'usa', parent.abbr, area.parent_code) AS div1_code, parent.name AS div1_name
    FROM admin_areas AS area
    JOIN (SELECT region, code, abbr, name FROM admin_areas WHERE layer = 'div1' AND region != 'europe'
          UNION ALL SELECT 'europe', code, NULL, name FROM country_names) AS parent
      ON parent.region = area.region AND parent.code = area.parent_code
    WHERE area.layer = 'div2'"""

HOTSPOTS_WITHIN_AREAS = f"""{SHARED_CTES},
    points AS (SELECT address AS id, lng AS lon, lat FROM newest_hotspots)
    SELECT point_id AS address, area_id, region, layer, code
    FROM {points_within("points", edges("(SELECT area_id AS id, geography FROM admin_areas)"))}
    JOIN admin_areas ON area_id = shape_id"""

AUDIT_CELL_ASSIGNMENT = f"""{SHARED_CTES},
    shells AS (SELECT * REPLACE (id || ':' || piece_no AS id) FROM div2_edges WHERE ring_no = 1),
    counted AS (
      SELECT h3_index, population_grid.population, count(region) AS area_count, count(DISTINCT region) AS regions
      FROM population_grid LEFT JOIN geopop USING (h3_index)
      GROUP BY ALL)
    SELECT h3_index,
           CASE WHEN regions > 1 THEN 'cross_region' WHEN area_count > 1 THEN 'overlap'
                WHEN h3_index IN (SELECT point_id FROM {points_within("cell_masses", "shells")}) THEN 'hole'
                ELSE 'outside' END AS problem,
           area_count, population
    FROM counted
    WHERE area_count != 1"""

COMPARE_BOUNDARY_VERSIONS = f"""{SHARED_CTES}
    SELECT *, population / nullif(sum(population) OVER (PARTITION BY region, div1_code), 0) AS share
    FROM (SELECT region, div1_code, gid_0, count(*) AS cells, {people()} AS population
          FROM population_grid
          LEFT JOIN (SELECT DISTINCT h3_index, region, div1_code FROM geopop) USING (h3_index)
          LEFT JOIN (SELECT DISTINCT h3_index, gid_0 FROM world_geopop) USING (h3_index)
          GROUP BY ALL)"""

TRANSLATE_COUNTY_CODES = f"""{SHARED_CTES}
    SELECT code AS fips, hasc, pop_2010,
           (SELECT {people()} FROM geopop WHERE geopop.region = 'usa' AND div2_code = code) AS grid_population
    FROM admin_areas
    LEFT JOIN (FROM ({INGEST_COUNTY_TABLE}) JOIN county_pages USING (page_id)
               QUALIFY row_number() OVER (PARTITION BY fips ORDER BY fetched_at DESC, page_id DESC, line_no DESC) = 1)
      AS newest ON newest.fips = code
    WHERE region = 'usa' AND layer = 'div2'"""
