"""The uplink survey: select due cells, generate probe targets and derive coverage from the responses."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cellreach.config import EXPIRY_DAYS, SERVICE_BATCH_SIZE, SERVICE_EXPIRY_DAYS
from cellreach.functions import cells
from cellreach.jobs import cycles, survey
from cellreach.jobs.running import run_concurrently
from cellreach.operators import uplinks, worklist
from cellreach.plans.inputs import AS_OF, Inputs, Location
from cellreach.scratch import materialize
from cellreach.sources.logs import MAPPERS, Log
from cellreach.sources.warehouse import Warehouse


def last_seen(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the last probe time for each region and cell, or null if the cell was never probed."""
    return Inputs.at(spark, data_dir).probe_status()


def survey_worklist(
    spark: SparkSession,
    data_dir: Location,
    now: datetime = AS_OF,
    expiry_days: int = EXPIRY_DAYS,
) -> DataFrame:
    """Return the cells in each region that were never probed or whose last probe has expired."""
    return worklist.due_cells(last_seen(spark, data_dir), now, expiry_days)


def survey_dry_run(
    spark: SparkSession, data_dir: Location, now: datetime = AS_OF
) -> DataFrame:
    """Report each region's survey size for a full refresh, the service expiry and the default expiry."""
    return worklist.dry_run(
        last_seen(spark, data_dir), now, (0, SERVICE_EXPIRY_DAYS, EXPIRY_DAYS)
    )


def batch_worklist(
    spark: SparkSession, data_dir: Location, now: datetime = AS_OF
) -> DataFrame:
    """Build the survey service's queue: each region's due cells in priority order, split into near-equal batches."""
    due = survey_worklist(spark, data_dir, now, SERVICE_EXPIRY_DAYS)
    return worklist.assign_batches(due.drop("reason"), SERVICE_BATCH_SIZE)


def probe_targets(
    spark: SparkSession, data_dir: Location, now: datetime = AS_OF
) -> DataFrame:
    """Write the children of every due cell as probe targets for the fetcher."""
    return survey.write_probe_targets(
        Warehouse.fresh(spark), survey_worklist(spark, data_dir, now)
    )


def cell_children(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the children of every populated cell, which are the probe targets for a worldwide survey."""
    return worklist.explode_child_cells(
        Inputs.at(spark, data_dir).read("population_grid")
    )


def scan_probe_responses(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return every probe response with its parent cell, classified as a hit, a miss or unresolved."""
    parent_index = cells.long_to_hex("cell").alias("h3_index")
    responses = Inputs.at(spark, data_dir).responses()
    return responses.select(
        "child_index", parent_index, "status", "fetched_at", "uplink_count", "outcome"
    )


def any_child_covered(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return one status per resolved cell: covered if any child has an uplink, uncovered if every child is a miss."""
    return uplinks.cell_verdicts(Inputs.at(spark, data_dir).responses())


def uplink_quality_by_cell(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute quality metrics per covered cell: children with uplinks, uplink count, signal strength and recency."""
    return uplinks.uplink_quality(Inputs.at(spark, data_dir).responses())


def _prepare_survey(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Seed the warehouse with a copy of the mappers log and return the cells in each region."""
    return run_concurrently(
        warehouse.spark,
        lambda: materialize(inputs.geopop().select("region", "h3_index")),
        lambda: Log(warehouse, MAPPERS).seed(inputs.read("mappers_updates")),
    )[0]


def run_mappers_survey(
    spark: SparkSession, data_dir: Location, now: datetime = AS_OF
) -> DataFrame:
    """Append coverage results for due cells to a stored copy of the mappers log and return the appended rows."""
    inputs = Inputs.at(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    return survey.run_survey(
        warehouse,
        _prepare_survey(warehouse, inputs),
        inputs.read("probe_responses"),
        now,
    )


def survey_cycles(
    spark: SparkSession,
    data_dir: Location,
    regions: Iterable[str] | None = None,
    expiry_days: int = SERVICE_EXPIRY_DAYS,
) -> DataFrame:
    """Run one survey per day of responses on a copy of the log, returning each status with the one it supersedes."""
    inputs = Inputs.at(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    geopop = _prepare_survey(warehouse, inputs)
    return cycles.run_cycles(
        warehouse, geopop, inputs.read("probe_responses"), regions, expiry_days
    )
