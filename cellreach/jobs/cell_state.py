"""Maintain a table of each cell's latest uplink status by merging the log in daily increments."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, when, xxhash64

from cellreach.functions import times
from cellreach.operators.columns import select_sql
from cellreach.scratch import staged
from cellreach.sources.merged import MergeOnReadTable
from cellreach.sources.warehouse import Warehouse

CELL_STATE = "cell_state"

# Sorts before every date.
_HISTORY_SUFFIX = "-history"


def _aggregate_state_sql(keys: str) -> str:
    """Return the state aggregation SQL. It uses only min and max, so merges are idempotent and order-independent."""
    return f"""
        SELECT {keys}, max(last_covered) <=> max(update_time) AS mappers_coverage, max(update_time) AS update_time,
               min(first_seen) AS first_seen, max(last_covered) AS last_covered
        FROM {{rows}} GROUP BY {keys}"""


def _to_state_rows(mappers_log: DataFrame) -> DataFrame:
    return mappers_log.filter("h3_index IS NOT NULL").selectExpr(
        "h3_index",
        "update_time",
        "update_time AS first_seen",
        "IF(mappers_coverage, update_time, NULL) AS last_covered",
    )


def state_table(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the table of each cell's latest status and its first-seen and last-covered timestamps."""
    return MergeOnReadTable(warehouse, CELL_STATE, _aggregate_state_sql("h3_index"))


def merge_increment(warehouse: Warehouse, log_rows: DataFrame) -> DataFrame:
    """Upsert log rows into the cell state table and return the updated table."""
    table = state_table(warehouse)
    table.merge(_to_state_rows(log_rows))
    return table.read()


def merge_pending_increments(
    warehouse: Warehouse, mappers_log: DataFrame, daily_from: date
) -> DataFrame:
    """Merge a full or partial log: one increment for all rows before ``daily_from``, then one per UTC day.

    The table records a checksum of each increment, so a rerun after an interruption merges only the days that are
    missing or have changed. The log is scanned once regardless of the number of days.
    """
    day = times.utc_date("update_time")
    table = state_table(warehouse)
    increment = when(day >= daily_from, day.cast("string")).otherwise(_HISTORY_SUFFIX)
    states = _to_state_rows(mappers_log)
    daily_states = select_sql(
        _aggregate_state_sql("h3_index, increment"),
        rows=states.withColumn("increment", increment),
    )
    with staged(daily_states, "increment") as increments:
        checksums = increments.groupBy("increment").agg(
            bit_xor(xxhash64(*states.columns))
        )
        for name, checksum in sorted(checksums.collect()) or [(_HISTORY_SUFFIX, 0)]:
            table.merge(increments.filter(col("increment") == name), **{name: checksum})
    return table.read()
