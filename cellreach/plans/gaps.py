"""Spatial coverage queries: gaps, covered areas, distances and sites for new hotspots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cellreach.jobs import gap_tracking, population, refresh
from cellreach.jobs.running import run_concurrently
from cellreach.operators import gaps
from cellreach.operators.signals import get_latest_snapshot
from cellreach.plans.inputs import AS_OF, Inputs, Location


def top_uncovered_cells(
    spark: SparkSession, data_dir: Location, limit: int = 10
) -> DataFrame:
    """Return the most populous uncovered cells in each second-level area."""
    return gaps.get_top_uncovered(Inputs.at(spark, data_dir).area_cells(), limit)


def coverage_gap_clusters(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find contiguous clusters of populated, uncovered cells and the population of each."""
    inputs = Inputs.at(spark, data_dir)
    return gaps.find_gap_clusters(inputs.read("population_grid"), inputs.signals())


def track_coverage_gaps(
    spark: SparkSession, data_dir: Location, now: datetime = AS_OF
) -> DataFrame:
    """Update stored copies of the grid and the logs, and report which gaps persist, close, open, split or merge."""
    inputs = Inputs.at(spark, data_dir)
    working_inputs = inputs.with_fresh_warehouse()
    run_concurrently(
        spark,
        lambda: population.store_grid(
            working_inputs.warehouse, inputs.read("population_grid")
        ),
        lambda: refresh.refresh(working_inputs.warehouse, inputs, now, ["history"]),
    )
    gap_tracking.record_baseline(working_inputs.warehouse)
    population.merge_delivery(
        working_inputs.warehouse, inputs.read("population_features")
    )
    refresh.refresh(
        working_inputs.warehouse, working_inputs, now, ["geopop", "snapshots", "survey"]
    )
    return gap_tracking.changes_since_baseline(working_inputs.warehouse)


def dissolve_covered_cells(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Dissolve adjacent covered cells into polygons for a coverage map."""
    inputs = Inputs.at(spark, data_dir)
    return gaps.dissolve_covered(inputs.read("population_grid"), inputs.signals())


def hops_to_coverage(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the number of hops from each populated cell to the nearest covered cell."""
    inputs = Inputs.at(spark, data_dir)
    return gaps.compute_hops_to_coverage(
        inputs.read("population_grid"), inputs.signals()
    )


def neighbour_coverage(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute coverage per second-level area, treating cells adjacent to a hotspot as covered too."""
    inputs = Inputs.at(spark, data_dir)
    snapshot = get_latest_snapshot(inputs.read("explorer_updates"))
    return gaps.compute_neighbour_coverage(
        inputs.area_cells(), inputs.read("population_grid"), snapshot
    )


def plan_new_hotspots(
    spark: SparkSession, data_dir: Location, sites: int = 100
) -> DataFrame:
    """Rank the sites in each region where new hotspots would reach the largest uncovered population."""
    inputs = Inputs.at(spark, data_dir)
    return gaps.plan_hotspots(inputs.geopop(), inputs.signals(), sites)
