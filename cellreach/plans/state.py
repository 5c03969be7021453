"""Queries for the current cell state and maintenance of the underlying coverage logs."""

import functools
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cellreach.jobs import cell_state, validation
from cellreach.jobs.running import run_concurrently
from cellreach.operators import signals
from cellreach.plans.inputs import Inputs, Location
from cellreach.sources.logs import EXPLORER, MAPPERS, Log, LogLayout
from cellreach.sources.warehouse import Warehouse

DAILY_MERGES_FROM = date(2024, 2, 23)


def most_recent_explorer(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the rows of the latest hotspot snapshot."""
    return signals.get_latest_snapshot(
        Inputs.at(spark, data_dir).read("explorer_updates")
    )


def most_recent_mappers(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the latest probe for each cell, keeping all rows tied on the timestamp."""
    return signals.get_latest_probes(Inputs.at(spark, data_dir).read("mappers_updates"))


def merge_signals(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return both coverage signals for every surveyed cell worldwide, with the older of their timestamps."""
    return Inputs.at(spark, data_dir).signals().filter("surveyed").drop("surveyed")


def most_recent(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return both coverage signals, with one row per surveyed cell and region."""
    return Inputs.at(spark, data_dir).region_cells().drop("population")


def covered_hexes(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return every cell worldwide that is currently covered by either signal."""
    return signals.covered_cells(Inputs.at(spark, data_dir).signals())


def covered_with_freshness(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each signal's covered cells, with the timestamp of that signal's oldest current observation."""
    inputs = Inputs.at(spark, data_dir)
    explorer, mappers = (
        signals.covered_with_freshness(latest, f"{name}_coverage").select(
            lit(name).alias("signal_name"), "*"
        )
        for name, latest in (
            ("explorer", signals.get_latest_snapshot(inputs.read("explorer_updates"))),
            ("mappers", signals.get_latest_status(inputs.read("mappers_updates"))),
        )
    )
    return explorer.unionByName(mappers)


def geopop_coverage(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each region's surveyed cells with their administrative areas, population and coverage flags."""
    return Inputs.at(spark, data_dir).area_cells()


def write_partitioned_logs(
    spark: SparkSession, data_dir: Location, cluster: bool = False
) -> DataFrame:
    """Write the explorer log partitioned by hour and the mappers log by day, and return per-partition statistics."""
    inputs = Inputs.at(spark, data_dir)
    warehouse = Warehouse.fresh(spark)

    def write_log(layout: LogLayout) -> DataFrame:
        log = Log(warehouse, layout)
        log.append(inputs.read(layout.name), cluster)
        return log.partition_summary()

    explorer, mappers = run_concurrently(
        spark,
        functools.partial(write_log, EXPLORER),
        functools.partial(write_log, MAPPERS),
    )
    return explorer.unionByName(mappers)


def validate_coverage_logs(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Quarantine invalid records from both logs, each with its failure reason."""
    tables = map(
        Inputs.at(spark, data_dir).read,
        ("explorer_updates", "mappers_updates", "population_grid"),
    )
    return validation.quarantine_log_faults(Warehouse.fresh(spark), *tables)


def upsert_cell_state(
    spark: SparkSession, data_dir: Location, daily_from: date = DAILY_MERGES_FROM
) -> DataFrame:
    """Load each cell's latest uplink status from records before ``daily_from``, then upsert the rest day by day."""
    return cell_state.merge_pending_increments(
        Warehouse.fresh(spark),
        Inputs.at(spark, data_dir).read("mappers_updates"),
        daily_from,
    )
