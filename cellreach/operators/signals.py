"""Derive the current state of each cell from the hotspot (explorer) and uplink (mappers) logs.

A cell is *surveyed* once it has been probed for uplinks, and *covered* if either signal is currently true.
The definitions are SQL statements because they are also published as views, and only a view stored as
SQL text is re-planned on each read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from cellreach.functions.times import hour_start_sql
from cellreach.operators.columns import select_sql
from cellreach.scratch import materialize

IS_COVERED = "(explorer_coverage OR mappers_coverage)"

LATEST_SNAPSHOT = f"""
    SELECT h3_index, explorer_coverage, update_time
    FROM {{explorer_log}}
    WHERE update_time >= (SELECT {hour_start_sql("max(update_time)")} FROM {{explorer_log}})"""

# Spark also applies the rank filter before the shuffle, so a frequently probed cell shuffles only its latest rows.
LATEST_PROBES = """
    SELECT h3_index, mappers_coverage, update_time
    FROM (SELECT *, rank() OVER (PARTITION BY h3_index ORDER BY update_time DESC) AS recency FROM {mappers_log})
    WHERE recency = 1 AND h3_index IS NOT NULL"""

LATEST_STATUS = """
    SELECT h3_index, max(IF(mappers_coverage, update_time, NULL)) <=> max(update_time) AS mappers_coverage,
           max(update_time) AS update_time
    FROM {rows}
    WHERE h3_index IS NOT NULL
    GROUP BY h3_index"""

# Both logs go through a single max aggregation, which allows partial aggregation before the shuffle and avoids a join.
CELL_SIGNALS = """
    SELECT h3_index,
           max(probed_at) IS NOT NULL AS surveyed,
           bool_or(has_hotspot) IS TRUE AS explorer_coverage,
           (max(heard_at) = max(probed_at)) IS TRUE AS mappers_coverage,
           least(max(probed_at), max(listed_at)) AS update_time
    FROM (SELECT h3_index, update_time AS probed_at, IF(mappers_coverage, update_time, NULL) AS heard_at,
                 NULL AS listed_at, NULL AS has_hotspot
          FROM {mappers_log}
          UNION ALL
          SELECT h3_index, NULL, NULL, update_time, explorer_coverage FROM {snapshot})
    WHERE h3_index IS NOT NULL
    GROUP BY h3_index"""

COVERED_CELLS = f"SELECT h3_index FROM {{signals}} WHERE {IS_COVERED}"

# Both sides of these two joins have a row per cell, so force a sort-merge join. Spark would decide to broadcast from
# the compressed size on disk, a fraction of the in-memory size, and build a copy for each view that a query reads.
AREA_CELLS = """
    SELECT /*+ MERGE(cells) */ cells.*, explorer_coverage, mappers_coverage
    FROM {geopop} AS cells JOIN {signals} AS signals ON cells.h3_index = signals.h3_index
    WHERE surveyed"""

REGION_CELLS = """
    SELECT /*+ MERGE(cells) */ DISTINCT h3_index, region, explorer_coverage, mappers_coverage, update_time, population
    FROM {geopop} AS cells JOIN {signals} USING (h3_index)
    WHERE surveyed"""


def is_covered() -> Column:
    """Return whether either signal covers the cell."""
    return expr(IS_COVERED)


def latest_coverage_flag(condition: Column | None = None) -> Column:
    """Build an aggregate for whether any probe at the latest timestamp found coverage; null if there are no probes."""
    ts = (
        col("update_time") if condition is None else when(condition, col("update_time"))
    )
    return when(
        F.max(ts).isNotNull(),
        F.max(ts).eqNullSafe(F.max(when(col("mappers_coverage"), ts))),
    )


def get_latest_snapshot(explorer_log: DataFrame) -> DataFrame:
    """Return all rows from the latest clock hour with data. Cells absent from it no longer have a hotspot."""
    return select_sql(LATEST_SNAPSHOT, explorer_log=explorer_log)


def get_latest_probes(mappers_log: DataFrame) -> DataFrame:
    """Return the rows with the latest timestamp for each cell, including ties."""
    return select_sql(LATEST_PROBES, mappers_log=mappers_log)


def get_latest_status(mappers_log: DataFrame) -> DataFrame:
    """Return one row per cell with its latest timestamp and whether any probe at that time found coverage.

    The result is itself a log with the same latest status, so partial results can be merged by applying this again.
    """
    return select_sql(LATEST_STATUS, rows=mappers_log)


def build_cell_signals(explorer_log: DataFrame, mappers_log: DataFrame) -> DataFrame:
    """Combine both logs into one row per cell that is surveyed or in the latest snapshot.

    ``update_time`` is the older of the two signals' latest timestamps.
    """
    return select_sql(
        CELL_SIGNALS,
        snapshot=get_latest_snapshot(explorer_log),
        mappers_log=mappers_log,
    )


def covered_cells(signals: DataFrame) -> DataFrame:
    """Return the IDs of cells covered by either signal, including unsurveyed cells."""
    return select_sql(COVERED_CELLS, signals=signals)


def area_cells(geopop: DataFrame, signals: DataFrame) -> DataFrame:
    """Return the ``geopop`` rows of surveyed cells with both coverage flags. All area reports build on this."""
    return select_sql(AREA_CELLS, geopop=geopop, signals=signals)


def region_cells(geopop: DataFrame, signals: DataFrame) -> DataFrame:
    """Return one row per surveyed cell and region, with the cell's state and population."""
    return select_sql(REGION_CELLS, geopop=geopop, signals=signals)


def with_signals(cells: DataFrame, signals: DataFrame) -> DataFrame:
    """Add ``surveyed`` and both coverage flags to every row, defaulting to false for cells missing from ``signals``."""
    flags = ["surveyed", "explorer_coverage", "mappers_coverage"]
    return cells.join(signals.select("h3_index", *flags), "h3_index", "left").fillna(
        False, flags
    )


def covered_with_freshness(current_rows: DataFrame, flag_col: str) -> DataFrame:
    """Return the cells covered by one signal, each with the oldest timestamp across all ``current_rows``."""
    current_rows = materialize(current_rows)
    oldest_time = current_rows.select(F.min("update_time")).scalar()
    return (
        current_rows.filter(flag_col)
        .select("h3_index")
        .distinct()
        .withColumn("oldest_update_time", oldest_time)
    )
