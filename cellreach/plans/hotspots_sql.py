"""DuckDB SQL equivalents of the queries in :mod:`cellreach.plans.hotspots`."""

from cellreach.plans.inputs_sql import SHARED_CTES

SCAN_HOTSPOT_PAGES = f"{SHARED_CTES} FROM entries"

HOTSPOT_COUNTS = f"""{SHARED_CTES}
    SELECT crawl_time, any_value(pages) AS pages, any_value(bad_pages) AS bad_pages, count(entry_no) AS hotspots,
           count(nullif(location_hex, '')) AS located, count(DISTINCT nullif(location_hex, '')) AS cells
    FROM (SELECT crawl_time, count(*) AS pages, count(*) - count(hotspots) AS bad_pages FROM parsed_pages GROUP BY ALL)
    LEFT JOIN entries USING (crawl_time)
    GROUP BY crawl_time"""

HOTSPOT_CELLS = f"""{SHARED_CTES}
    SELECT DISTINCT location_hex AS h3_index, true AS explorer_coverage, crawl_time AS update_time
    FROM entries WHERE location_hex != ''"""

LOAD_EXPLORER_SNAPSHOTS = f"""{SHARED_CTES}
    FROM ({HOTSPOT_CELLS})
    WHERE update_time IN (SELECT crawl_time FROM readable_pages WHERE request_cursor IS NULL)
      AND update_time NOT IN (
        SELECT crawl_time FROM (SELECT crawl_time, next_cursor FROM readable_pages WHERE next_cursor IS NOT NULL
                                EXCEPT SELECT crawl_time, request_cursor FROM readable_pages))"""

CRAWL_PAGE_CHAINS = f"""{SHARED_CTES},
    linked AS (
      SELECT *, (SELECT min(other.page_id) FROM readable_pages AS other
                 WHERE other.crawl_time = page.crawl_time AND other.next_cursor = page.request_cursor) AS predecessor,
             next_cursor IS NOT NULL AND NOT EXISTS (
               FROM readable_pages AS other
               WHERE other.crawl_time = page.crawl_time AND other.request_cursor = page.next_cursor) AS next_missing
      FROM readable_pages AS page),
    chains AS (
      SELECT page_id, page_id AS head_page_id, 0::BIGINT AS depth, request_cursor IS NULL AS from_start
      FROM linked WHERE predecessor IS NULL
      UNION ALL
      SELECT linked.page_id, head_page_id, depth + 1, from_start
      FROM chains JOIN linked ON predecessor = chains.page_id)
    SELECT page_id, crawl_time, head_page_id, depth, from_start, next_missing
    FROM linked LEFT JOIN chains USING (page_id)"""

SUPERFLUOUS_HOTSPOTS = f"""{SHARED_CTES}
    SELECT region, div2_code, sum(listed)::BIGINT AS hotspots, count(*) AS cells, hotspots - cells AS superfluous,
           first(h3_index ORDER BY listed DESC, h3_index) AS busiest_cell, max(listed) AS busiest_count
    FROM (SELECT region, div2_code, h3_index, count(*) AS listed
          FROM newest_hotspots JOIN geopop ON h3_index = location_hex GROUP BY ALL)
    GROUP BY region, div2_code"""
