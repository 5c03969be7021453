"""Sketch- and sample-based estimates for metrics whose exact values would need a far larger shuffle or survey."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    shiftrightunsigned,
    unix_date,
    when,
    xxhash64,
)

from cellreach.functions import times
from cellreach.functions.numbers import sum_or_zero
from cellreach.operators.crawls import is_located
from cellreach.operators.ranking import top_n_per_group
from cellreach.operators.signals import is_covered

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# The count error is at most 3.5 * total entries / items tracked.
_FREQUENT_ITEMS_TRACKED = 16_384


def estimate_cells_probed(mappers_log: DataFrame, window_days: int = 7) -> DataFrame:
    """Count probes per UTC day and estimate the distinct cells probed and covered that day.

    Distinct cells probed over the trailing window are estimated by merging the daily sketches, so the log is read once.
    """
    # Hash the ID because sketches skip empty strings, and an empty ID must count as a value here.
    cell_hash = xxhash64("h3_index")
    daily_sketches = (
        mappers_log.filter("h3_index IS NOT NULL")
        .groupBy(times.utc_date("update_time").alias("probe_date"))
        .agg(
            count("*").alias("probes"),
            hll_sketch_agg(cell_hash, _DISTINCT_SKETCH_BITS).alias("probed"),
            hll_sketch_agg(
                when(col("mappers_coverage"), cell_hash), _DISTINCT_SKETCH_BITS
            ).alias("covered"),
        )
    )
    trailing_window = Window.orderBy(unix_date("probe_date")).rangeBetween(
        1 - window_days, 0
    )
    return daily_sketches.select(
        "probe_date",
        "probes",
        hll_sketch_estimate("probed").alias("cells_day"),
        hll_sketch_estimate("covered").alias("covered_day"),
        hll_sketch_estimate(hll_union_agg("probed").over(trailing_window)).alias(
            "cells_week"
        ),
    )


def estimate_staleness_quantiles(status: DataFrame, now: datetime) -> DataFrame:
    """Return the exact maximum and approximate p50, p90 and p99 days since the last probe, per region and overall."""
    age_days = times.seconds_between(col("last_seen"), lit(now)) / times.SECONDS_PER_DAY
    return (
        status.filter("last_seen IS NOT NULL")
        .select(
            explode(array("region", lit("total"))).alias("region"),
            age_days.alias("age"),
        )
        .groupBy("region")
        .agg(
            count("*").alias("cells"),
            F.max("age").alias("max_age"),
            percentile_approx("age", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "ages"
            ),
        )
        .selectExpr(
            "region",
            "cells",
            "max_age",
            "ages[0] AS p50_age",
            "ages[1] AS p90_age",
            "ages[2] AS p99_age",
        )
    )


def find_frequent_cells(entries: DataFrame, min_share: float) -> DataFrame:
    """Find cells with roughly ``min_share`` or more of a crawl's located entries, using a frequent-items sketch.

    The threshold is lowered by the sketch's maximum error, so there are no false negatives.
    """
    threshold = min_share - 3.5 / _FREQUENT_ITEMS_TRACKED
    if threshold < min_share / 2:
        raise ValueError(
            f"a share of {min_share} is too close to the error of the sketch"
        )
    top_k = expr(
        f"approx_top_k(location_hex, {int(2 / threshold)}, {_FREQUENT_ITEMS_TRACKED})"
    )
    return (
        entries.filter(is_located())
        .groupBy("crawl_time")
        .agg(count("*").alias("located"), top_k.alias("top"))
        .select("crawl_time", "located", inline("top"))
        .filter(col("count") >= threshold * col("located"))
        .selectExpr(
            "crawl_time", "item AS h3_index", "located", "count AS entries_estimate"
        )
    )


def sample_cells(sampling_frame: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to ``sample_size`` of each region's ``(region, h3_index, population)`` rows, weighted by population.

    Uses priority sampling (Duffield, Lund and Thorup, 2007): ``weight`` is the population that a sampled cell
    represents. Random values are derived from hashes of the IDs, so the sample does not depend on row order.
    """
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "h3_index"), 11) + 1) / 2.0**53
    ranked = top_n_per_group(
        sampling_frame.withColumn("priority", col("population") / uniform),
        ["region"],
        [desc("priority"), "h3_index"],
        sample_size + 1,
        "h3_index",
        frame_cells=lit(1),
        total=col("population"),
    )
    threshold = F.max(when(col("place") > sample_size, col("priority"))).over(
        Window.partitionBy("region")
    )
    weighted = ranked.withColumn(
        "weight", greatest(col("population").cast("double"), threshold)
    )
    return weighted.filter(col("place") <= sample_size).drop("priority", "place")


def estimate_coverage(sample: DataFrame) -> DataFrame:
    """Estimate each region's percentage of population covered from :func:`sample_cells` rows with coverage flags."""
    covered_share = least(
        sum_or_zero("weight", is_covered()) / F.sum("weight"), lit(1.0)
    )
    return sample.groupBy("region", "frame_cells", "total").agg(
        count("*").alias("sampled_cells"),
        F.round(100 * covered_share, 6).alias("percent_estimate"),
    )
