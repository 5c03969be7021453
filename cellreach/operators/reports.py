"""Population coverage reports by area, country and region.

Reports aggregate cells first and join names afterwards, so windows and sorts process only one row per area.
As in :mod:`cellreach.operators.signals`, reports that are published as views are defined as SQL statements.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    try_divide,
)

from cellreach.config import REGIONS, Region
from cellreach.functions import cells as cell_ids
from cellreach.functions.numbers import percent, percent_sql, sum_or_zero
from cellreach.operators.columns import select_sql
from cellreach.operators.signals import IS_COVERED, is_covered, with_signals
from cellreach.operators.uplinks import cell_verdicts, has_solid_uplink

_COVERED_PEOPLE = f"sum(population) FILTER (WHERE {IS_COVERED})"
_PERCENT = f"{percent_sql('covered', 'total')} AS percent"
_ORDER_BY_PERCENT_DESC = "ORDER BY percent DESC NULLS LAST"

REGION_ROLLUP = f"""
    SELECT *, {percent_sql("pop_cover", "pop_total")} AS percent
    FROM (SELECT IF(grouping(region) = 1, 'total', region) AS region,
                 count(*) AS h3_indices,
                 min(update_time) AS earliest_update_time,
                 max(update_time) AS latest_update_time,
                 sum(population) AS pop_total,
                 coalesce({_COVERED_PEOPLE}, 0) AS pop_cover
          FROM {{region_cells}}
          GROUP BY ROLLUP (region))
    WHERE h3_indices > 0
    ORDER BY pop_total, region"""

DIV1_REPORT = f"""
    SELECT *, rank() OVER (PARTITION BY region {_ORDER_BY_PERCENT_DESC}) AS place
    FROM (SELECT region, div1_code, div1_name, covered, total, {_PERCENT}
          FROM (SELECT region, div1_code, coalesce({_COVERED_PEOPLE}, 0) AS covered, sum(population) AS total
                FROM {{area_cells}}
                GROUP BY region, div1_code)
          JOIN {{div1_areas}} USING (region, div1_code))"""

# The minimum parent code is computed in a second aggregation, because min() on a string would make Spark sort all cells.
DIV2_REPORT = f"""
    SELECT *, rank() OVER (PARTITION BY region {_ORDER_BY_PERCENT_DESC}) AS place
    FROM (SELECT region, sums.div1_code, div2_code, div2_name, div1_name, covered, total, {_PERCENT}
          FROM (SELECT region, div2_code, min(div1_code) AS div1_code,
                       coalesce(sum(covered), 0) AS covered, sum(total) AS total
                FROM (SELECT region, div2_code, div1_code, {_COVERED_PEOPLE} AS covered, sum(population) AS total
                      FROM {{area_cells}}
                      GROUP BY region, div2_code, div1_code)
                GROUP BY region, div2_code) AS sums
          LEFT JOIN {{div2_areas}} USING (region, div2_code))"""

COMBINED_DIV1_REPORT = f"""
    SELECT region, div1_code AS spt_id, div1_name AS spt_name, percent, rank() OVER ({_ORDER_BY_PERCENT_DESC}) AS place
    FROM {{div1_report}}"""


def country_report_sql(regions: Iterable[Region]) -> str:
    """Build the country report SQL: one row per single-country region, and one per first-level area elsewhere."""
    regions_sql = " UNION ALL ".join(
        f"SELECT '{region.name}' AS region, {repr(region.country) if region.country else 'string(NULL)'} AS whole"
        for region in regions
    )
    return f"""
        SELECT *, rank() OVER ({_ORDER_BY_PERCENT_DESC}) AS place
        FROM (SELECT *, {_PERCENT}
              FROM (SELECT IF(whole IS NULL, div1_code, region) AS code, coalesce(whole, div1_name) AS country,
                           sum(IF(whole IS NULL, coalesce(covered, 0), covered)) AS covered, sum(total) AS total
                    FROM ({regions_sql})
                    LEFT JOIN (SELECT region, div1_code, {_COVERED_PEOPLE} AS covered, sum(population) AS total
                               FROM {{area_cells}}
                               GROUP BY region, div1_code) USING (region)
                    LEFT JOIN {{div1_areas}} USING (region, div1_code)
                    GROUP BY ALL)
              WHERE country IS NOT NULL)"""


def region_stats(region_cells: DataFrame) -> DataFrame:
    """Roll up cell counts, freshness and population by region, ordered by ascending population.

    A cell in two regions is counted twice in the total.
    """
    return select_sql(REGION_ROLLUP, region_cells=region_cells)


def div1_report(area_cells: DataFrame, div1_areas: DataFrame) -> DataFrame:
    """Compute coverage of the surveyed population per named first-level area, ranked within its region."""
    return select_sql(DIV1_REPORT, area_cells=area_cells, div1_areas=div1_areas)


def div2_report(area_cells: DataFrame, div2_areas: DataFrame) -> DataFrame:
    """Compute coverage of the surveyed population per second-level area.

    Areas missing from ``div2_areas`` are kept with null names.
    """
    return select_sql(DIV2_REPORT, area_cells=area_cells, div2_areas=div2_areas)


def div2_census(
    geopop: DataFrame, signals: DataFrame, div2_areas: DataFrame
) -> DataFrame:
    """Compute cell count, population and coverage of the surveyed population per second-level area that has cells."""
    is_surveyed = col("surveyed")
    totals = (
        with_signals(geopop, signals)
        .groupBy("region", "div1_code", "div2_code")
        .agg(
            count("*").alias("cells"),
            sum_or_zero("population").alias("population"),
            sum_or_zero("population", is_surveyed).alias("total"),
            sum_or_zero("population", is_surveyed & is_covered()).alias("covered"),
        )
    )
    named_totals = totals.join(
        div2_areas.drop("div1_code"), ["region", "div2_code"], "left"
    )
    metric_cols = *totals.columns[3:], percent("covered", "total").alias("percent")
    return named_totals.select(
        *totals.columns[:3], "div2_name", "div1_name", *metric_cols
    )


def combined_div1_report(report: DataFrame) -> DataFrame:
    """Rank first-level areas across regions, using common column names."""
    return select_sql(COMBINED_DIV1_REPORT, div1_report=report)


def country_report(area_cells: DataFrame, div1_areas: DataFrame) -> DataFrame:
    """Compute coverage per country. A single-country region always has a row, with nulls for empty sums."""
    return select_sql(
        country_report_sql(REGIONS.values()),
        area_cells=area_cells,
        div1_areas=div1_areas,
    )


def selected_areas_with_total(report: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Filter a first-level report to ``codes`` and add a ``total`` row, even if no area matches."""
    selected = report.filter(col("div1_code").isin(list(codes)))
    exploded = selected.select(
        explode(array("div1_code", lit("total"))).alias("div1_code"), "covered", "total"
    )
    empty_total = report.sparkSession.sql(
        "SELECT 'total' AS div1_code, 0L AS covered, 0L AS total"
    )
    return (
        exploded.unionByName(empty_total)
        .groupBy("div1_code")
        .agg(F.sum("covered").alias("covered"), F.sum("total").alias("total"))
        .withColumn("percent", percent("covered", "total"))
    )


def weighted_coverage(
    area_cells: DataFrame, keys: Sequence[str], weight: Column | str = "population"
) -> DataFrame:
    """Sum the ``covered`` and ``total`` weight per group, for any cell measure such as population or land area."""
    return area_cells.groupBy(*keys).agg(
        sum_or_zero(weight, is_covered()).alias("covered"),
        sum_or_zero(weight).alias("total"),
    )


def _population_by_status() -> list[Column]:
    return [
        sum_or_zero("population").alias("total"),
        sum_or_zero("population", col("surveyed")).alias("surveyed"),
        sum_or_zero("population", is_covered()).alias("covered"),
    ]


def world_report(
    world_geopop: DataFrame, world_areas: DataFrame, signals: DataFrame
) -> DataFrame:
    """Compute coverage of the total population per country worldwide. Hotspots count even in unsurveyed cells."""
    country_names = world_areas.groupBy("gid_0").agg(F.min("name_0").alias("name_0"))
    return (
        with_signals(world_geopop.select("h3_index", "gid_0", "population"), signals)
        .distinct()
        .groupBy("gid_0")
        .agg(*_population_by_status())
        .join(country_names, "gid_0")
        .select(
            "gid_0",
            "name_0",
            "total",
            "surveyed",
            "covered",
            percent("covered", "total").alias("percent"),
        )
    )


def parent_cell_report(
    grid: DataFrame, signals: DataFrame, resolutions: Iterable[int]
) -> DataFrame:
    """Aggregate cell counts and population by ancestor cell at the given resolutions, for zoomable maps."""
    ancestors = [
        struct(
            cell_ids.ancestor(col("cell"), resolution).alias("ancestor"),
            lit(resolution).alias("resolution"),
        )
        for resolution in resolutions
    ]
    return (
        with_signals(
            grid.select(
                "h3_index", "population", cell_ids.hex_to_long("h3_index").alias("cell")
            ),
            signals,
        )
        .select("*", inline(array(*ancestors)))
        .groupBy("ancestor", "resolution")
        .agg(count("*").alias("cells"), *_population_by_status())
        .select(
            cell_ids.long_to_hex("ancestor").alias("h3_index"),
            "resolution",
            "cells",
            "total",
            "surveyed",
            "covered",
        )
    )


def signal_agreement(geopop: DataFrame, signals: DataFrame) -> DataFrame:
    """Break down each region's cells and population by which signals cover them, including unsurveyed cells."""
    category = expr("""
        CASE WHEN NOT surveyed THEN IF(explorer_coverage, 'unsurveyed_hotspot', 'unsurveyed')
             WHEN explorer_coverage THEN IF(mappers_coverage, 'both', 'explorer_only')
             ELSE IF(mappers_coverage, 'mappers_only', 'neither') END""")
    return (
        with_signals(geopop.select("h3_index", "region", "population"), signals)
        .distinct()
        .groupBy("region", category.alias("category"))
        .agg(count("*").alias("cells"), sum_or_zero("population").alias("population"))
        .withColumn(
            "share",
            try_divide(
                "population", F.sum("population").over(Window.partitionBy("region"))
            ),
        )
    )


def strict_report(
    geopop: DataFrame,
    hotspot_entries: DataFrame,
    classified: DataFrame,
    min_rssi: int,
    max_age_days: int,
) -> DataFrame:
    """Sum each region's total, covered and strictly covered population over cells with a conclusive probe result.

    Strict coverage requires an online hotspot or an uplink that meets the RSSI and age thresholds.
    """
    probe_results = cell_verdicts(
        classified, bool_or(has_solid_uplink(min_rssi, max_age_days)).alias("solid")
    )
    hotspot_cells = hotspot_entries.groupBy(col("location_hex").alias("h3_index")).agg(
        lit(True).alias("explorer_coverage"), bool_or("online").alias("online")
    )
    return (
        geopop.select("h3_index", "region", "population")
        .join(probe_results, "h3_index")
        .join(hotspot_cells, "h3_index", "left")
        .distinct()
        .groupBy("region")
        .agg(
            sum_or_zero("population").alias("total"),
            sum_or_zero("population", is_covered()).alias("covered"),
            sum_or_zero("population", col("online") | col("solid")).alias(
                "covered_strict"
            ),
        )
    )
