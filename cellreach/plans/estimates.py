"""Queries for approximate statistics, sample estimates and predictions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cellreach.jobs.running import log_metrics
from cellreach.operators import estimates, prediction
from cellreach.plans.inputs import AS_OF, Inputs, Location
from cellreach.sources.hotspot_pages import explode_hotspots
from cellreach.sources.warehouse import Warehouse


def approx_cells_probed(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Estimate the number of distinct cells probed each day and over the trailing week."""
    return estimates.estimate_cells_probed(
        Inputs.at(spark, data_dir).read("mappers_updates")
    )


def approx_staleness_quantiles(
    spark: SparkSession, data_dir: Location, now: datetime = AS_OF
) -> DataFrame:
    """Estimate age quantiles of each region's latest probes, to help choose an expiry."""
    return estimates.estimate_staleness_quantiles(
        Inputs.at(spark, data_dir).probe_status(), now
    )


def approx_crowded_cells(
    spark: SparkSession, data_dir: Location, min_share: float = 0.002
) -> DataFrame:
    """Find the cells that hold a large share of each crawl's hotspots (heavy hitters)."""
    return estimates.find_frequent_cells(
        explode_hotspots(Inputs.at(spark, data_dir).pages()), min_share
    )


def estimate_coverage_from_sample(
    spark: SparkSession, data_dir: Location, size: int = 2000, seed: int = 1
) -> DataFrame:
    """Store a weighted sample of each region's cells and estimate population coverage from it."""
    sampling_frame = (
        Inputs.at(spark, data_dir)
        .region_cells()
        .filter("population > 0")
        .drop("update_time")
    )
    sampled_cells = estimates.sample_cells(sampling_frame, size, seed)
    stored_sample = Warehouse.fresh(spark).replace(
        "coverage_sample",
        sampled_cells,
        "Sampled cells and the people that each stands for",
    )
    return estimates.estimate_coverage(stored_sample)


def predict_unsurveyed_coverage(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Predict the uplink probability for unsurveyed cells, and for holdout cells used to evaluate the model."""
    inputs = Inputs.at(spark, data_dir)
    scores = prediction.score_cells(inputs.read("population_grid"), inputs.signals())
    log_metrics("held-out cells", prediction.evaluate_holdout(scores).first().asDict())
    return scores
