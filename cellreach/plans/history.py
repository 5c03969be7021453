"""Queries for coverage and survey history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cellreach.config import SERVICE_PAUSE_SECONDS
from cellreach.functions.numbers import percent
from cellreach.operators import history
from cellreach.plans.inputs import AS_OF, Inputs, Location

A_MONTH_BEFORE = datetime(2024, 2, 1, tzinfo=UTC)


def _read_cells_and_logs(
    spark: SparkSession, data_dir: Location
) -> tuple[DataFrame, DataFrame, DataFrame]:
    inputs = Inputs.at(spark, data_dir)
    return (
        inputs.geopop(),
        inputs.read("explorer_updates"),
        inputs.read("mappers_updates"),
    )


def coverage_history(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute each region's coverage as of the end of each day."""
    cells, *logs = _read_cells_and_logs(spark, data_dir)
    daily = history.compute_daily_coverage(
        cells.select("h3_index", "region", "population").distinct(), *logs, ["region"]
    )
    return daily.drop("days_ago").withColumn("percent", percent("covered", "total"))


def forecast_coverage_growth(
    spark: SparkSession, data_dir: Location, days_back: int = 28, days_ahead: int = 30
) -> DataFrame:
    """Compute each first-level area's recent coverage trend and forecast its coverage percentage."""
    keys = ["region", "div1_code"]
    return history.forecast_coverage(
        history.compute_daily_coverage(*_read_cells_and_logs(spark, data_dir), keys),
        keys,
        days_back,
        days_ahead,
    )


def coverage_change_by_div2(
    spark: SparkSession,
    data_dir: Location,
    first: datetime = A_MONTH_BEFORE,
    second: datetime = AS_OF,
) -> DataFrame:
    """Compute the population that gained or lost coverage between two dates, per second-level area."""
    return history.compute_coverage_change(
        *_read_cells_and_logs(spark, data_dir), first, second
    )


def snapshot_churn(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the cells and population gained and lost between consecutive hotspot snapshots."""
    inputs = Inputs.at(spark, data_dir)
    return history.compute_snapshot_churn(
        inputs.read("explorer_updates"), inputs.read("population_grid")
    )


def mappers_status_periods(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Collapse the probe log into periods of unchanged status for each cell."""
    return history.build_status_periods(
        Inputs.at(spark, data_dir).read("mappers_updates")
    )


def survey_runs(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Sessionize the probe log into survey runs separated by inactivity gaps, with each run's throughput."""
    return history.sessionize_probes(
        Inputs.at(spark, data_dir).read("mappers_updates"), SERVICE_PAUSE_SECONDS
    )
