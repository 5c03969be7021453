"""Streaming queries over probe results ``(h3_index, mappers_coverage, update_time)``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cellreach.functions.numbers import percent
from cellreach.operators.columns import select_sql
from cellreach.operators.reports import weighted_coverage
from cellreach.operators.signals import (
    LATEST_STATUS,
    get_latest_snapshot,
    get_latest_status,
)
from cellreach.scratch import broadcast_if_small, materialize
from cellreach.sources.logs import MAPPERS, Log
from cellreach.sources.merged import MergeOnReadTable
from cellreach.sources.warehouse import Warehouse
from cellreach.streaming import sinks

LATEST_STATE = "latest_mappers_state"
LIVE_DIV1_REPORT = "live_coverage_by_div1"


def append_to_log(
    results: DataFrame,
    warehouse: Warehouse,
    every_seconds: int | None = None,
    name: str = "probe_results",
) -> StreamingQuery:
    """Append each result exactly once to the mappers log, which is shared with batch jobs and views."""
    log = Log(warehouse, MAPPERS)

    def append_batch(batch_df: DataFrame, batch_id: int) -> bool:
        return log.append_once(batch_df, f"{name}_{batch_id}")

    return sinks.start(results, append_batch, warehouse, name, every_seconds)


def latest_state(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the table of each cell's latest uplink status, maintained by the streams below."""
    return MergeOnReadTable(warehouse, LATEST_STATE, LATEST_STATUS)


def keep_latest_state(
    results: DataFrame, warehouse: Warehouse, every_seconds: int | None = None
) -> StreamingQuery:
    """Upsert each batch's changed cells into :func:`latest_state`. The state store holds one row per cell."""
    state_table = latest_state(warehouse)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> bool:
        return state_table.merge(batch_df, batch_id=batch_id)

    return sinks.start(
        get_latest_status(results), upsert_batch, warehouse, LATEST_STATE, every_seconds
    )


def start_div1_report_stream(
    results: DataFrame,
    warehouse: Warehouse,
    geopop: DataFrame,
    explorer_log: DataFrame,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Maintain the latest state table and update coverage per first-level area after each batch.

    The cells and the latest hotspot snapshot are fixed at stream start. The first batch aggregates the full state.
    Later batches update the totals incrementally, subtracting each changed cell's old status and adding its new one.
    """
    hotspots = (
        get_latest_snapshot(explorer_log)
        .filter("explorer_coverage")
        .select("h3_index", "explorer_coverage")
    )
    cells = materialize(
        geopop.drop("div2_code").join(hotspots.distinct(), "h3_index", "left")
    )
    state_table, is_first_batch = latest_state(warehouse), True

    def sum_coverage(statuses: DataFrame, sign: int = 1) -> DataFrame:
        return weighted_coverage(
            cells.join(statuses, "h3_index"),
            ["region", "div1_code"],
            sign * col("population"),
        )

    def update_report(batch_df: DataFrame, batch_id: int) -> bool:
        nonlocal is_first_batch
        updates = broadcast_if_small(batch_df)
        previous = (
            None
            if is_first_batch
            else broadcast_if_small(state_table.read(only=updates.select("h3_index")))
        )
        state_table.merge(updates, batch_id=batch_id)
        if is_first_batch:
            totals = sum_coverage(state_table.read())
        else:
            partial_sums = (
                warehouse.read(LIVE_DIV1_REPORT)
                .drop("percent")
                .union(sum_coverage(previous, -1))
                .union(sum_coverage(updates))
            )
            totals = select_sql(
                sinks.build_sum_sql("region, div1_code", "covered", "total"),
                rows=partial_sums,
            )
        report = totals.withColumn("percent", percent("covered", "total"))
        warehouse.replace(
            LIVE_DIV1_REPORT,
            report,
            "People covered per first-level area, as of the last batch",
        )
        is_first_batch = False
        return True

    return sinks.start(
        get_latest_status(results),
        update_report,
        warehouse,
        LATEST_STATE,
        every_seconds,
    )
