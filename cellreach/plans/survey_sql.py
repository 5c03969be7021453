"""DuckDB SQL equivalents of the queries in :mod:`cellreach.plans.survey`."""

from cellreach.plans.inputs_sql import NOW, SHARED_CTES, cell_id_to_int, is_pentagon


def due_cells_sql(expiry_hours: int) -> str:
    """Build a query for each region's cells that were never probed or last probed at least ``expiry_hours`` ago."""
    return f"""{SHARED_CTES}
        SELECT region, h3_index, IF(last_seen IS NULL, 'add', 'refresh') AS reason, last_seen
        FROM probe_status WHERE last_seen IS NULL OR last_seen <= {NOW} - INTERVAL {expiry_hours} HOURS"""


def _child_cells_sql(parents: str) -> str:
    return f"""
        SELECT h3_index, printf('%x', {cell_id_to_int("h3_index")} + (1::BIGINT << 52) - ((7 - digit) << 18)) AS child_index,
               digit = 0 AS is_center
        FROM (SELECT DISTINCT h3_index, unnest(range(7)) AS digit FROM {parents})
        WHERE digit != 1 OR NOT {is_pentagon("h3_index")}"""


LAST_SEEN = f"{SHARED_CTES} FROM probe_status"

SURVEY_WORKLIST = due_cells_sql(7 * 24)

SURVEY_DRY_RUN = f"""{SHARED_CTES}
    SELECT region, expire_days, count(*) FILTER (NOT stale) AS retain_cells,
           count(*) FILTER (stale IS NULL) AS add_cells, count(*) FILTER (stale) AS refresh_cells,
           min(last_seen) FILTER (stale) AS earliest_refresh, max(last_seen) FILTER (stale) AS latest_refresh
    FROM (SELECT *, last_seen <= IF(expire_days = 0, last_seen, {NOW} - to_hours(24 * expire_days)) AS stale
          FROM (SELECT *, unnest([0, 3, 7]) AS expire_days FROM probe_status))
    GROUP BY ALL"""

BATCH_WORKLIST = f"""
    SELECT region, h3_index, last_seen, row_number() OVER queue AS queue_no, ntile(batches) OVER queue AS batch_no
    FROM (SELECT *, ceil(count(*) OVER (PARTITION BY region) / 30)::BIGINT AS batches FROM ({due_cells_sql(3 * 24)}))
    WINDOW queue AS (PARTITION BY region ORDER BY last_seen NULLS FIRST, h3_index)"""

PROBE_TARGETS = _child_cells_sql(f"({SURVEY_WORKLIST})")

CELL_CHILDREN = _child_cells_sql("population_grid")

SCAN_PROBE_RESPONSES = f"""{SHARED_CTES}
    SELECT child_index, h3_index, status, fetched_at, uplink_count, outcome FROM responses"""

ANY_CHILD_COVERED = f"{SHARED_CTES} FROM verdicts"

UPLINK_QUALITY_BY_CELL = f"""{SHARED_CTES},
    kept AS (
      FROM responses WHERE h3_index IS NOT NULL AND uplinks IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY child_index ORDER BY fetched_at DESC, body DESC) = 1),
    heard AS (
      SELECT h3_index, try_cast(uplink ->> '$.rssi' AS INTEGER) AS rssi,
             try_cast(uplink ->> '$.timestamp' AS TIMESTAMPTZ) AS heard_at
      FROM (SELECT h3_index, unnest(uplinks) AS uplink FROM kept))
    FROM (SELECT h3_index, count(*)::INTEGER AS children_answered,
                 (count(*) FILTER (uplink_count > 0))::INTEGER AS children_heard
          FROM kept GROUP BY ALL)
    JOIN (SELECT h3_index, count(*) AS uplinks, max(rssi) AS best_rssi, median(rssi::DOUBLE) AS median_rssi,
                 max(heard_at) AS newest_uplink
          FROM heard GROUP BY ALL) USING (h3_index)"""

RUN_MAPPERS_SURVEY = f"""{SHARED_CTES}
    SELECT DISTINCT h3_index, reason, mappers_coverage, update_time
    FROM ({SURVEY_WORKLIST}) JOIN verdicts USING (h3_index)"""
