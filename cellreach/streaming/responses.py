"""Streaming queries over raw responses from the uplink service."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, unhex
from pyspark.sql.streaming import StreamingQuery

from cellreach.functions.times import SECONDS_PER_HOUR
from cellreach.operators.uplinks import cell_verdicts, hourly_health
from cellreach.scratch import materialize
from cellreach.sources.logs import MAPPERS, Log
from cellreach.sources.merged import MergeOnReadTable
from cellreach.sources.probe_responses import classify_responses
from cellreach.sources.warehouse import Warehouse
from cellreach.streaming import sinks

PROBE_HEALTH = "probe_health"


def start_mappers_log_stream(
    responses: DataFrame,
    warehouse: Warehouse,
    due_cells: DataFrame,
    every_seconds: int | None = None,
    survey_name: str = "survey",
) -> StreamingQuery:
    """Append to the mappers log when a due cell's coverage is determined, or its status or timestamp changes.

    The state store holds a flag, a bitmask of child cells that responded and a timestamp per cell, so a cell's
    responses may span batches and restarts. State covers all cells, so it stays correct if ``due_cells`` changes
    on restart. A new ``survey_name`` starts without the responses of earlier surveys.
    """
    log = Log(warehouse, MAPPERS)
    due_keys = materialize(due_cells.select("h3_index").distinct())

    def append_batch(batch_df: DataFrame, _batch_id: int) -> bool:
        log.append_missing(due_keys.join(materialize(batch_df), "h3_index"))
        return True

    return sinks.start(
        cell_verdicts(classify_responses(responses)),
        append_batch,
        warehouse,
        survey_name,
        every_seconds,
    )


def _get_health_table(warehouse: Warehouse) -> MergeOnReadTable:
    count_columns = "responses", "hits", "misses", "throttled", "failed"
    return MergeOnReadTable(
        warehouse, PROBE_HEALTH, sinks.build_sum_sql("hour_start", *count_columns)
    )


def watch_health(
    responses: DataFrame, warehouse: Warehouse, every_seconds: int | None = None
) -> StreamingQuery:
    """Maintain hourly response counts by outcome, deduplicating responses across batches."""
    classified = classify_responses(responses).select(
        "child_index",
        "status",
        "fetched_at",
        "outcome",
        unhex(sha2("body", 256)).alias("body_digest"),
    )
    health_table = _get_health_table(warehouse)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> bool:
        return health_table.merge(hourly_health(batch_df), batch_id=batch_id)

    return sinks.start(
        sinks.deduplicate_stream(classified),
        merge_batch,
        warehouse,
        PROBE_HEALTH,
        every_seconds,
    )


def read_health(warehouse: Warehouse) -> DataFrame:
    """Read the hourly counts maintained by :func:`watch_health` and add the request rate."""
    return (
        _get_health_table(warehouse)
        .read()
        .withColumn("requests_per_second", col("responses") / SECONDS_PER_HOUR)
    )
