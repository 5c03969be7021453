"""Coverage history, reconstructed from the explorer and mappers logs.

The logs are first aggregated to one row per cell and day or hour, and unpartitioned windows process only one row
per day, hour or quarter hour. Window sizes are therefore bounded by the time range rather than by log volume.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    regr_slope,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from cellreach.functions import times
from cellreach.functions.numbers import sum_or_zero
from cellreach.operators.signals import latest_coverage_flag, get_latest_snapshot
from cellreach.scratch import broadcast_if_small

# Any cell outside the top 1,000 accounts for less than 0.1% of the log.
_BUSIEST_CELLS = 1000


def _get_daily_changes(explorer_log: DataFrame, mappers_log: DataFrame) -> DataFrame:
    """Return the days on which a cell became ``surveyed`` (1), or became ``covered`` (1) or uncovered (-1)."""
    effective_snapshots = broadcast_if_small(
        explorer_log.groupBy(times.utc_date("update_time").alias("since"))
        .agg(times.hour_start("max(update_time)").alias("hour"))
        .withColumn("until", lead("since").over(Window.orderBy("since")))
    )
    # A listing expires on the day of the next snapshot, unless that snapshot also lists the cell.
    listings = (
        explorer_log.filter("explorer_coverage")
        .join(effective_snapshots, times.hour_start("update_time") == col("hour"))
        .selectExpr("h3_index", "stack(2, since, true, until, false) AS (day, listed)")
    )
    daily_flags = (
        mappers_log.select(
            "h3_index",
            times.utc_date("update_time").alias("day"),
            "mappers_coverage",
            "update_time",
        )
        .unionByName(listings, allowMissingColumns=True)
        .filter("h3_index IS NOT NULL AND day IS NOT NULL")
        .groupBy("h3_index", "day")
        .agg(latest_coverage_flag().alias("heard"), bool_or("listed").alias("listed"))
    )
    window_sql = "PARTITION BY h3_index ORDER BY day"
    lag_exprs = [
        f"lag({name}) IGNORE NULLS OVER ({window_sql}) AS was_{name}"
        for name in ("heard", "listed")
    ]

    def covered_sql(mappers_flag: str, explorer_flag: str) -> str:
        return f"IF({mappers_flag} IS NOT NULL AND ({mappers_flag} OR {explorer_flag}), 1, 0)"

    currently_covered = covered_sql(
        "coalesce(heard, was_heard)", "coalesce(listed, was_listed)"
    )
    deltas = daily_flags.selectExpr("*", *lag_exprs).selectExpr(
        "h3_index",
        "day",
        "int(heard IS NOT NULL AND was_heard IS NULL) AS surveyed",
        f"{currently_covered} - {covered_sql('was_heard', 'was_listed')} AS covered",
    )
    return deltas.filter("surveyed != 0 OR covered != 0")


def compute_daily_coverage(
    geopop: DataFrame,
    explorer_log: DataFrame,
    mappers_log: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Return surveyed ``cells`` and ``covered`` and ``total`` population per group at the end of each UTC ``report_date``.

    Each group has rows from its first probe to the last day of the mappers log; ``days_ago`` is relative to that day.
    Only state changes are aggregated per day, so the cost does not scale with cells times days.
    """
    population = coalesce("population", lit(0))
    changes = (
        _get_daily_changes(explorer_log, mappers_log)
        .join(geopop, "h3_index")
        .groupBy(*keys, "day")
        .agg(
            F.sum("surveyed").alias("cells"),
            F.sum(col("covered") * population).alias("covered"),
            F.sum(col("surveyed") * population).alias("total"),
        )
        .withColumn(
            "last_day", mappers_log.select(times.utc_date("max(update_time)")).scalar()
        )
    )
    running_window = Window.partitionBy(*keys).orderBy("day")
    running_totals = changes.withColumns(
        {
            name: F.sum(name).over(running_window)
            for name in ("cells", "covered", "total")
        }
        | {"through": least(date_sub(lead("day").over(running_window), 1), "last_day")}
    )
    return (
        running_totals.filter("day <= through")
        .withColumn("report_date", explode(sequence("day", "through")))
        .select(
            *keys,
            "report_date",
            "cells",
            "covered",
            "total",
            datediff("last_day", "report_date").alias("days_ago"),
        )
    )


def forecast_coverage(
    daily_coverage: DataFrame, keys: Sequence[str], days_back: int, days_ahead: int
) -> DataFrame:
    """Fit and extrapolate a linear trend for each group's recent percentages from :func:`compute_daily_coverage`."""
    percent = 100 * col("covered") / col("total")
    day = -col("days_ago")
    slope = when(F.min(percent) == F.max(percent), 0.0).otherwise(
        regr_slope(percent, day)
    )
    projected = avg(percent) + slope * (days_ahead - avg(day))
    return (
        daily_coverage.filter((col("days_ago") < days_back) & (col("total") != 0))
        .groupBy(*keys)
        .agg(
            count("*").cast("int").alias("days_used"),
            slope.alias("slope_per_day"),
            greatest(least(projected, lit(100.0)), lit(0.0)).alias("forecast_percent"),
        )
        .filter("days_used >= 2")
    )


def compute_coverage_change(
    geopop: DataFrame,
    explorer_log: DataFrame,
    mappers_log: DataFrame,
    first_cutoff: datetime,
    second_cutoff: datetime,
) -> DataFrame:
    """Return the population that gained or lost coverage between two cutoffs, per second-level division.

    Only cells already surveyed at the first cutoff are included, so survey expansion is not counted as coverage growth.
    """
    update_time = col("update_time")
    observations = mappers_log.filter(update_time < second_cutoff).select(
        "h3_index", "mappers_coverage", "update_time"
    )
    for name, cutoff in (
        ("listed_before", first_cutoff),
        ("listed_after", second_cutoff),
    ):
        snapshot = get_latest_snapshot(explorer_log.filter(update_time < cutoff))
        listings = snapshot.selectExpr("h3_index", f"explorer_coverage AS {name}")
        observations = observations.unionByName(listings, allowMissingColumns=True)
    states = (
        observations.groupBy("h3_index")
        .agg(
            F.min(update_time).alias("first_probe"),
            (
                latest_coverage_flag(update_time < first_cutoff)
                | bool_or("listed_before").eqNullSafe(True)
            ).alias("before"),
            (latest_coverage_flag() | bool_or("listed_after").eqNullSafe(True)).alias(
                "after"
            ),
        )
        .filter(col("first_probe") < first_cutoff)
    )
    covered_before = col("before")
    covered_after = col("after")
    return (
        geopop.join(states, "h3_index")
        .groupBy("region", "div2_code")
        .agg(
            sum_or_zero("population").alias("total"),
            sum_or_zero("population", covered_before).alias("covered_before"),
            sum_or_zero("population", covered_after).alias("covered_after"),
            sum_or_zero("population", covered_after & ~covered_before).alias("gained"),
            sum_or_zero("population", covered_before & ~covered_after).alias("lost"),
        )
    )


def compute_snapshot_churn(explorer_log: DataFrame, grid: DataFrame) -> DataFrame:
    """Return each hourly snapshot's cell count and population, with gains and losses since the previous snapshot."""
    hourly_log = explorer_log.withColumn(
        "snapshot_hour", times.hour_start("update_time")
    )
    window = Window.orderBy("snapshot_hour")
    hours = (
        hourly_log.select("snapshot_hour")
        .distinct()
        .withColumn("previous_hour", lag("snapshot_hour").over(window))
    )
    listing_totals = (
        hourly_log.filter("explorer_coverage")
        .select("h3_index", "snapshot_hour")
        .distinct()
        .withColumn(
            "last_listed", lag("snapshot_hour").over(window.partitionBy("h3_index"))
        )
        .join(grid.select("h3_index", "population"), "h3_index", "left")
        .groupBy("snapshot_hour", "last_listed")
        .agg(count("*").alias("cells"), F.sum("population").alias("population"))
    )
    is_retained = col("last_listed") == col("previous_hour")
    totals = (
        hours.join(listing_totals, "snapshot_hour", "left")
        .groupBy("snapshot_hour")
        .agg(
            sum_or_zero("cells").alias("cells"),
            sum_or_zero("cells", is_retained).alias("cells_kept"),
            sum_or_zero("cells", col("last_listed").isNull()).alias("first_time"),
            sum_or_zero("population").alias("population"),
            sum_or_zero("population", is_retained).alias("population_kept"),
        )
    )
    return totals.select(
        "snapshot_hour",
        "cells",
        (col("cells") - col("cells_kept")).alias("gained"),
        (lag("cells", 1, 0).over(window) - col("cells_kept")).alias("lost"),
        "first_time",
        "population",
        (col("population") - col("population_kept")).alias("population_gained"),
        (lag("population", 1, 0).over(window) - col("population_kept")).alias(
            "population_lost"
        ),
    )


def _merge_runs(
    segments: DataFrame, partition_key: Column, can_merge: Column
) -> DataFrame:
    """Merge consecutive ``(flag, start, end, probes)`` segments with the same flag, per cell and ``partition_key``.

    A segment is merged into the preceding run only if ``can_merge`` is true. A run ends where the next row in its
    partition starts, unless its last segment already has an ``end``.
    """
    # Spark's fast prefix sort uses the first eight bytes of the first key. Nearby cell ids share a prefix, so hash them.
    segments = segments.withColumns(
        {"part": partition_key, "scattered": xxhash64("h3_index", partition_key)}
    )
    window = Window.partitionBy("scattered", "h3_index", "part").orderBy("start")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    run_starts = segments.withColumns(
        {
            "begins": ~(can_merge & lag("flag").over(window).eqNullSafe(col("flag"))),
            "previous_end": coalesce(lag("end").over(window), "start"),
            "last_end": last("end").over(full_window),
            "remaining": F.sum("probes").over(full_window)
            - coalesce(F.sum("probes").over(preceding_window), lit(0)),
        }
    ).filter("begins")
    return run_starts.withColumns(
        {
            "end": coalesce(lead("previous_end").over(window), "last_end"),
            "probes": col("remaining") - lead("remaining", 1, 0).over(window),
            "is_first": lag("start").over(window).isNull(),
        }
    )


def build_status_periods(
    mappers_log: DataFrame, hot_key_min_rows: int = 20_000, bucket_seconds: int = 600
) -> DataFrame:
    """Collapse each cell's consecutive probes with the same result into periods; ``valid_to`` is null for the current one.

    The log can be heavily skewed by cell. A top-k sketch detects the hot keys, whose runs are first computed per time
    bucket. Only the first and last run of a bucket can extend beyond it, so only those share a window partition in
    the second pass. Which cells are bucketed does not affect the result.
    """
    non_null_log = mappers_log.filter("h3_index IS NOT NULL")
    hot_keys_sql = f"filter(approx_top_k(xxhash64(h3_index), {_BUSIEST_CELLS}), cell -> cell.count >= {hot_key_min_rows}).item"
    is_hot_key = array_contains(
        non_null_log.selectExpr(hot_keys_sql).scalar(), xxhash64("h3_index")
    )
    probes = (
        non_null_log.groupBy("h3_index", col("update_time").alias("start"))
        .agg(bool_or("mappers_coverage").eqNullSafe(True).alias("flag"))
        .withColumns(
            {
                "is_busy": is_hot_key,
                "end": lit(None).cast("timestamp"),
                "probes": lit(1),
            }
        )
    )
    bucket_runs = _merge_runs(
        probes,
        when(col("is_busy"), times.time_bucket("start", bucket_seconds)),
        lit(True),
    )
    interior_run_key = when(~col("is_first") & col("end").isNotNull(), col("start"))
    return _merge_runs(bucket_runs, interior_run_key, col("is_first")).selectExpr(
        "h3_index",
        "start AS valid_from",
        "end AS valid_to",
        "flag AS mappers_coverage",
        "probes",
    )


def sessionize_probes(mappers_log: DataFrame, gap_seconds: int) -> DataFrame:
    """Split probes into sessions at gaps of at least ``gap_seconds``, and return each session's size and throughput.

    A time bucket of that length cannot contain such a gap, so only each bucket's first and last probe are compared.
    """
    probes = mappers_log.filter("h3_index IS NOT NULL").select(
        "h3_index",
        "update_time",
        times.time_bucket("update_time", gap_seconds).alias("slot"),
    )
    window = Window.orderBy("slot")
    gap = times.seconds_between(lag("last").over(window), col("first"))
    sessions = broadcast_if_small(
        probes.groupBy("slot")
        .agg(F.min("update_time").alias("first"), F.max("update_time").alias("last"))
        .withColumn("after_pause", gap >= gap_seconds)
        .select("slot", (count_if("after_pause").over(window) + 1).alias("run_no"))
    )
    return (
        probes.join(sessions, "slot")
        .groupBy("run_no", "h3_index")
        .agg(
            F.min("update_time").alias("first"),
            F.max("update_time").alias("last"),
            count_distinct("update_time").alias("probes"),
        )
        .groupBy("run_no")
        .agg(
            F.min("first").alias("started"),
            F.max("last").alias("ended"),
            F.sum("probes").alias("probes"),
            count("*").alias("cells"),
        )
        .withColumn(
            "probes_per_second",
            try_divide("probes", times.seconds_between(col("started"), col("ended"))),
        )
    )
