"""DuckDB SQL equivalents of the queries in :mod:`cellreach.plans.history`."""

from cellreach.plans.inputs_sql import (
    COVERED,
    NOW,
    SHARED_CTES,
    merged_signals,
    people,
    percent,
    utc_day,
    utc_floor,
)

_DAILY_STATES = f"""{SHARED_CTES},
    probes AS (
      SELECT h3_index, {utc_day("update_time")} AS day, update_time, coalesce(bool_or(mappers_coverage), false) AS flag
      FROM mappers_updates GROUP BY ALL),
    days AS (
      SELECT first_day + unnest(range(last_day - first_day + 1))::INTEGER AS report_date, last_day
      FROM (SELECT min(day) AS first_day, max(day) AS last_day FROM probes)),
    listed AS (
      SELECT DISTINCT report_date, h3_index, true AS has_hotspot
      FROM (SELECT report_date, {utc_floor("max(update_time)")} AS newest
            FROM days JOIN explorer_updates ON {utc_day("update_time")} <= report_date GROUP BY report_date)
      JOIN explorer_updates ON {utc_floor("update_time")} = newest AND explorer_coverage),
    states AS (
      SELECT report_date, last_day, h3_index, heard OR has_hotspot IS NOT NULL AS is_covered
      FROM (SELECT report_date, last_day, h3_index, arg_max(flag, update_time) AS heard
            FROM days JOIN probes ON day <= report_date GROUP BY ALL)
      LEFT JOIN listed USING (report_date, h3_index))"""


def _covered_before(cutoff: str, alias: str) -> str:
    logs = (
        f"(FROM {log} WHERE update_time < {cutoff})"
        for log in ("explorer_updates", "mappers_updates")
    )
    return f"(SELECT h3_index, {COVERED} AS {alias} FROM {merged_signals(*logs)})"


COVERAGE_HISTORY = f"""{_DAILY_STATES}
    SELECT *, {percent("covered", "total")} AS percent
    FROM (SELECT region, report_date, count(*) AS cells, {people("is_covered")} AS covered, {people()} AS total
          FROM states JOIN region_cells USING (h3_index) GROUP BY ALL)"""

FORECAST_COVERAGE_GROWTH = f"""{_DAILY_STATES}
    SELECT region, div1_code, count(*)::INTEGER AS days_used,
           IF(count(DISTINCT share) = 1, 0, regr_slope(share, day)) AS slope_per_day,
           least(greatest(regr_intercept(share, day) + 30 * regr_slope(share, day), 0), 100) AS forecast_percent
    FROM (SELECT region, div1_code, report_date - last_day AS day, 100 * {people("is_covered")} / {people()} AS share
          FROM states JOIN geopop USING (h3_index)
          WHERE report_date > last_day - 28
          GROUP BY ALL HAVING {people()} != 0)
    GROUP BY ALL HAVING count(*) >= 2"""

COVERAGE_CHANGE_BY_DIV2 = f"""{SHARED_CTES}
    SELECT region, div2_code, {people()} AS total, {people("was")} AS covered_before, {people("now")} AS covered_after,
           {people("now AND NOT was")} AS gained, {people("was AND NOT now")} AS lost
    FROM geopop
    JOIN {_covered_before("TIMESTAMPTZ '2024-02-01 00:00:00+00'", "was")} USING (h3_index)
    JOIN {_covered_before(NOW, "now")} USING (h3_index)
    GROUP BY ALL"""

SNAPSHOT_CHURN = f"""
    WITH numbered AS (
      SELECT *, dense_rank() OVER (ORDER BY snapshot_hour) AS snapshot_no
      FROM (SELECT DISTINCT h3_index, explorer_coverage, {utc_floor("update_time")} AS snapshot_hour
            FROM explorer_updates)),
    members AS (
      SELECT h3_index, snapshot_no, snapshot_no = min(snapshot_no) OVER (PARTITION BY h3_index) AS is_first
      FROM numbered WHERE explorer_coverage),
    paired AS (
      SELECT h3_index, snapshot_no, is_first, is_first IS NOT NULL AS now, earlier IS NOT NULL AS was
      FROM members FULL JOIN (SELECT h3_index, snapshot_no + 1 AS snapshot_no, true AS earlier FROM members)
        USING (h3_index, snapshot_no))
    SELECT snapshot_hour, count(*) FILTER (now) AS cells, count(*) FILTER (NOT was) AS gained,
           count(*) FILTER (NOT now) AS lost, count(*) FILTER (is_first) AS first_time, {people("now")} AS population,
           {people("NOT was")} AS population_gained, {people("NOT now")} AS population_lost
    FROM (SELECT DISTINCT snapshot_hour, snapshot_no FROM numbered)
    LEFT JOIN paired USING (snapshot_no)
    LEFT JOIN population_grid USING (h3_index)
    GROUP BY snapshot_hour"""

MAPPERS_STATUS_PERIODS = """
    SELECT h3_index, min(update_time) AS valid_from,
           lead(min(update_time)) OVER (PARTITION BY h3_index ORDER BY min(update_time)) AS valid_to,
           flag AS mappers_coverage, count(*) AS probes
    FROM (SELECT *, row_number() OVER (PARTITION BY h3_index ORDER BY update_time)
                    - row_number() OVER (PARTITION BY h3_index, flag ORDER BY update_time) AS island
          FROM (SELECT h3_index, update_time, coalesce(bool_or(mappers_coverage), false) AS flag
                FROM mappers_updates WHERE h3_index IS NOT NULL GROUP BY ALL))
    GROUP BY h3_index, flag, island"""

SURVEY_RUNS = """
    SELECT run_no, min(update_time) AS started, max(update_time) AS ended, count(*) AS probes,
           count(DISTINCT h3_index) AS cells,
           probes / nullif((epoch_us(ended) - epoch_us(started)) / 1e6, 0) AS probes_per_second
    FROM (SELECT *, (sum(IF(pause < 900000000, 0, 1)) OVER (ORDER BY update_time))::BIGINT AS run_no
          FROM (SELECT *, epoch_us(update_time) - epoch_us(lag(update_time) OVER (ORDER BY update_time)) AS pause
                FROM (SELECT DISTINCT h3_index, update_time FROM mappers_updates WHERE h3_index IS NOT NULL)))
    GROUP BY run_no"""
