"""Track changes in coverage gaps against a baseline snapshot."""

from pyspark.sql import DataFrame

from cellreach.jobs.population import GRID
from cellreach.operators import gaps
from cellreach.operators.signals import build_cell_signals
from cellreach.sources.logs import EXPLORER, MAPPERS, Log
from cellreach.sources.warehouse import Warehouse

GAP_BASELINE = "gap_baseline"


def _get_current_state(warehouse: Warehouse) -> DataFrame:
    logs = (Log(warehouse, layout).read() for layout in (EXPLORER, MAPPERS))
    return gaps.build_gap_state(warehouse.read(GRID), build_cell_signals(*logs))


def record_baseline(warehouse: Warehouse) -> None:
    """Snapshot each cell's population and gap cluster from the current grid table and logs."""
    warehouse.replace(
        GAP_BASELINE,
        _get_current_state(warehouse),
        "Each cell's people and gap cluster before an update",
    )


def changes_since_baseline(warehouse: Warehouse) -> DataFrame:
    """Return cell and population totals for each pair of baseline and current clusters; null means no gap.

    A cluster that appears in several pairs has split or merged. Only persisted tables are read.
    """
    return gaps.compare_gap_states(
        warehouse.read(GAP_BASELINE), _get_current_state(warehouse)
    )
