"""DuckDB SQL equivalents of the :mod:`cellreach.plans.streams` outputs after all available data is processed."""

from cellreach.plans.inputs_sql import (
    COVERED,
    SHARED_CTES,
    merged_signals,
    people,
    percent,
    utc_day,
    utc_floor,
)
from cellreach.plans.reports_sql import region_stats_sql
from cellreach.plans.survey_sql import due_cells_sql

STREAM_APPEND_LOG = (
    f"SELECT *, {utc_day('update_time')} AS update_date FROM mappers_updates"
)

_OLDER_PROBES = (
    "(FROM mappers_updates WHERE update_time < TIMESTAMPTZ '2024-02-23 00:00:00+00')"
)

STREAM_INTO_REPORTS = f"""{SHARED_CTES}
    SELECT region, later.h3_indices, later.latest_update_time, later.pop_total, later.pop_cover, later.percent,
           earlier.percent AS percent_before, coalesce(due_cells, 0) AS due_cells, log_rows
    FROM (SELECT region, count(update_time) AS log_rows FROM region_cells LEFT JOIN mappers_updates USING (h3_index)
          GROUP BY region)
    LEFT JOIN ({region_stats_sql("signals")}) AS later USING (region)
    LEFT JOIN ({region_stats_sql(merged_signals("explorer_updates", _OLDER_PROBES))}) AS earlier USING (region)
    LEFT JOIN (SELECT region, count(*) AS due_cells FROM ({due_cells_sql(7 * 24)}) GROUP BY region) USING (region)"""

STREAM_LATEST_STATE = f"""{SHARED_CTES}
    SELECT h3_index, coalesce(bool_or(mappers_coverage), false) AS mappers_coverage, update_time
    FROM newest_probes GROUP BY ALL"""

STREAM_COVERAGE_BY_DIV1 = f"""{SHARED_CTES}
    SELECT *, {percent("covered", "total")} AS percent
    FROM (SELECT region, div1_code, {people(COVERED)} AS covered, {people()} AS total FROM area_cells GROUP BY ALL)"""

STREAM_HOTSPOT_CELLS = f"""{SHARED_CTES}
    SELECT crawl_time, location_hex AS h3_index, count(DISTINCT address) AS hotspots,
           count(DISTINCT address) FILTER (online) AS online_hotspots
    FROM entries WHERE location_hex != '' GROUP BY ALL"""

STREAM_PROBE_HEALTH = f"""{SHARED_CTES}
    SELECT {utc_floor("fetched_at")} AS hour_start, count(*) AS responses, count(*) FILTER (outcome = 'hit') AS hits,
           count(*) FILTER (outcome = 'miss') AS misses, count(*) FILTER (status = 429) AS throttled,
           count(*) - hits - misses - throttled AS failed, count(*) / 3600 AS requests_per_second
    FROM (SELECT DISTINCT child_index, status, body, fetched_at, outcome FROM responses)
    GROUP BY 1"""

SURVEY_SERVICE = f"{SHARED_CTES} FROM verdicts WHERE h3_index IN (SELECT h3_index FROM ({due_cells_sql(3 * 24)}))"
