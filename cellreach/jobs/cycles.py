"""Run a recurring survey with one cycle per UTC day, evaluating the due cells using only that day's responses."""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from cellreach.config import SERVICE_EXPIRY_DAYS
from cellreach.functions import times
from cellreach.jobs.survey import select_regions
from cellreach.operators.signals import get_latest_status
from cellreach.operators.uplinks import cell_verdicts
from cellreach.operators.worklist import due_reason
from cellreach.scratch import materialize, staged
from cellreach.sources.logs import MAPPERS, Log
from cellreach.sources.merged import MergeOnReadTable
from cellreach.sources.probe_responses import classify_responses
from cellreach.sources.warehouse import Warehouse

CYCLE_VERDICTS = "survey_cycle_verdicts"
CYCLE_COUNTS = "survey_cycle_counts"

_VERDICT_SCHEMA = (
    "cycle_start timestamp, h3_index string, reason string, previous_coverage boolean, mappers_coverage boolean,"
    " update_time timestamp"
)


def _start_of_day(day: str) -> datetime:
    return datetime.fromisoformat(day).replace(tzinfo=UTC)


def _compute_cycle_outcome(
    cells: DataFrame, log: DataFrame, verdicts: DataFrame, day: str, expiry_days: int
) -> DataFrame:
    """Return each region's cells with their due ``reason`` and verdict for ``day``, each null if there is none."""
    latest_status = get_latest_status(log).toDF(
        "h3_index", "previous_coverage", "last_seen"
    )
    return (
        cells.join(latest_status, "h3_index", "left")
        .withColumns(
            {
                "cycle_start": lit(_start_of_day(day)),
                "reason": due_reason(_start_of_day(day), expiry_days),
            }
        )
        .join(verdicts.filter(col("day") == day), "h3_index", "left")
    )


def _count_outcomes(outcome: DataFrame) -> DataFrame:
    return outcome.groupBy("cycle_start", "region").agg(
        expr("count_if(reason IS NULL) AS retained"),
        expr("count_if(reason = 'add' AND update_time IS NOT NULL) AS added"),
        expr("count_if(reason = 'refresh' AND update_time IS NOT NULL) AS refreshed"),
        expr("count_if(reason IS NOT NULL AND update_time IS NULL) AS still_due"),
    )


def run_cycles(
    warehouse: Warehouse,
    geopop: DataFrame,
    responses: DataFrame,
    regions: Iterable[str] | None = None,
    expiry_days: int = SERVICE_EXPIRY_DAYS,
    before: date = date.max,
) -> DataFrame:
    """Run a cycle for each unprocessed day in ``responses`` and return the verdicts of all cycles so far.

    Each day is processed only once, so ``before`` should be the first day whose responses are still arriving. Verdicts
    are persisted before they are appended to the mappers log, so the next run can complete an interrupted cycle.
    """
    verdicts_table = MergeOnReadTable(warehouse, CYCLE_VERDICTS)
    counts_table = MergeOnReadTable(warehouse, CYCLE_COUNTS)
    log = Log(warehouse, MAPPERS)
    empty_df = warehouse.spark.createDataFrame([], _VERDICT_SCHEMA)

    def append_to_log(day: str) -> None:
        rows = verdicts_table.read().filter(col("cycle_start") == _start_of_day(day))
        log.append_once(rows.select(*MAPPERS.schema.names), f"cycle_{day}")

    if processed_days := list(verdicts_table.marks()):
        append_to_log(processed_days[-1])
    dated_responses = responses.withColumn(
        "day", times.utc_date("fetched_at").cast("string")
    )
    pending_responses = dated_responses.filter(
        ~col("day").isin(processed_days) & (col("day") < before.isoformat())
    )
    cells = select_regions(geopop, regions).select("region", "h3_index").distinct()
    with staged(
        cell_verdicts(classify_responses(pending_responses), per=["day"]), "day"
    ) as verdicts:
        for (day,) in sorted(pending_responses.select("day").distinct().collect()):
            outcome = materialize(
                _compute_cycle_outcome(cells, log.read(), verdicts, day, expiry_days)
            )
            counts_table.merge(_count_outcomes(outcome), **{day: True})
            due_verdicts = (
                outcome.filter("reason IS NOT NULL AND update_time IS NOT NULL")
                .select(*empty_df.columns)
                .distinct()
            )
            verdicts_table.merge(due_verdicts, **{day: True})
            append_to_log(day)
    return verdicts_table.read() if verdicts_table.marks() else empty_df
