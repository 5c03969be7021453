"""DuckDB SQL equivalents of the queries in :mod:`cellreach.plans.state`."""

from cellreach.plans.inputs_sql import SHARED_CTES, is_valid_cell_id, utc_floor

_BOTH_LOGS = """(
    SELECT 'explorer_updates' AS log_name, h3_index, explorer_coverage AS flag, update_time FROM explorer_updates
    UNION ALL SELECT 'mappers_updates', h3_index, mappers_coverage, update_time FROM mappers_updates)"""

MOST_RECENT_EXPLORER = f"{SHARED_CTES} FROM newest_snapshot"

MOST_RECENT_MAPPERS = f"{SHARED_CTES} FROM newest_probes"

MERGE_SIGNALS = f"{SHARED_CTES} FROM signals"

MOST_RECENT = f"""{SHARED_CTES}
    SELECT h3_index, region, explorer_coverage, mappers_coverage, update_time
    FROM region_cells JOIN signals USING (h3_index)"""

COVERED_HEXES = f"{SHARED_CTES} FROM covered_cells"

COVERED_WITH_FRESHNESS = f"""{SHARED_CTES}
    SELECT 'explorer' AS signal_name, h3_index, (SELECT min(update_time) FROM newest_snapshot) AS oldest_update_time
    FROM newest_snapshot WHERE explorer_coverage
    UNION
    SELECT 'mappers', h3_index, (SELECT min(update_time) FROM newest_probes)
    FROM newest_probes WHERE mappers_coverage"""

GEOPOP_COVERAGE = f"{SHARED_CTES} FROM area_cells"

WRITE_PARTITIONED_LOGS = f"""
    SELECT log_name,
           IF(log_name = 'explorer_updates', {utc_floor("update_time")}, {utc_floor("update_time", 86400)})
             AS partition_start,
           count(*) AS row_count, count(*) FILTER (flag) AS true_rows, count(DISTINCT h3_index) AS cells
    FROM {_BOTH_LOGS}
    GROUP BY ALL"""

VALIDATE_COVERAGE_LOGS = f"""
    FROM (SELECT *, CASE WHEN coalesce(h3_index, '') = '' THEN 'missing_id'
                         WHEN NOT {is_valid_cell_id("h3_index", 8)} THEN 'bad_id'
                         WHEN flag IS NULL THEN 'null_flag'
                         WHEN count(flag) OVER (PARTITION BY log_name, h3_index, update_time) = 2 THEN 'conflict'
                         WHEN h3_index NOT IN (SELECT h3_index FROM population_grid) THEN 'off_grid'
                         WHEN copies > 1 THEN 'repeated' END AS reason
          FROM (SELECT *, count(*) AS copies FROM {_BOTH_LOGS} GROUP BY ALL))
    WHERE reason IS NOT NULL"""

UPSERT_CELL_STATE = f"""{SHARED_CTES}
    FROM (SELECT h3_index, coalesce(bool_or(mappers_coverage), false) AS mappers_coverage, update_time
          FROM newest_probes GROUP BY ALL)
    JOIN (SELECT h3_index, min(update_time) AS first_seen, max(update_time) FILTER (mappers_coverage) AS last_covered
          FROM mappers_updates GROUP BY ALL) USING (h3_index)"""
