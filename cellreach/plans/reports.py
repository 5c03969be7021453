"""Coverage report queries."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, cos, count, lit, radians

from cellreach.config import CONTIGUOUS_STATES, REGIONS
from cellreach.functions.projections import METRES_PER_DEGREE
from cellreach.jobs import downloads, refresh, views
from cellreach.jobs.population import GEOPOP
from cellreach.operators import areas, maps, reports, signals
from cellreach.operators.columns import union_all
from cellreach.operators.measures import measure_cells
from cellreach.plans.inputs import AS_OF, Inputs, Location
from cellreach.sources.warehouse import Warehouse

MAP_RESOLUTIONS = range(3, 8)
STRICT_MIN_RSSI = -110
STRICT_MAX_AGE_DAYS = 30


def region_stats(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report surveyed cells, freshness and covered population per region and in total, by ascending population."""
    return reports.region_stats(Inputs.at(spark, data_dir).region_cells())


def coverage_by_div1(
    spark: SparkSession, data_dir: Location, regions: Iterable[str] | None = None
) -> DataFrame:
    """Report the percentage of the surveyed population covered in each state, province or European country."""
    inputs = Inputs.at(spark, data_dir)
    area_names = areas.div1_areas(inputs.read("admin_areas"), inputs.read("countries"))
    return reports.div1_report(inputs.area_cells(regions), area_names)


def coverage_by_div1_geo(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Publish views with first-level geometries enabled for all regions, and return that report with its geometries."""
    inputs = Inputs.at(spark, data_dir)
    regions = [region.with_div1_shapes() for region in REGIONS.values()]
    workspace = inputs.with_fresh_warehouse()
    refresh.refresh(workspace.warehouse, inputs, AS_OF, ["history", "geopop"])
    views.publish_views(
        workspace.warehouse,
        inputs.read("admin_areas"),
        inputs.read("countries"),
        regions,
    )
    div1_areas = workspace.warehouse.read("div1_areas")
    report = reports.div1_report(workspace.area_cells(), div1_areas)
    return report.join(div1_areas.drop("div1_name"), ["region", "div1_code"])


def coverage_by_div2(
    spark: SparkSession, data_dir: Location, regions: Iterable[str] | None = None
) -> DataFrame:
    """Report the percentage of the surveyed population covered in each county or other second-level area."""
    inputs = Inputs.at(spark, data_dir)
    area_names = areas.enrich_boundaries(
        inputs.read("admin_areas"), inputs.read("countries")
    )
    return reports.div2_report(inputs.area_cells(regions), area_names)


def coverage_by_div2_geo(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the second-level report with geometries for choropleth maps. Cells are assigned before simplification."""
    inputs = Inputs.at(spark, data_dir)
    map_regions = [region for region in REGIONS.values() if region.div2.with_geometry]
    boundaries = areas.enrich_boundaries(
        inputs.read("admin_areas"), inputs.read("countries")
    )
    geoms = maps.map_areas(boundaries, "div2", map_regions).select(
        "region", "div2_code", "geography", "vertex_count"
    )
    report = coverage_by_div2(
        spark, data_dir, [region.name for region in map_regions]
    ).drop("place")
    return report.join(geoms, ["region", "div2_code"], "left").select(
        *report.columns, "geography", "vertex_count"
    )


def coverage_usa_canada(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Rank US states and Canadian provinces in a single coverage report."""
    return reports.combined_div1_report(
        coverage_by_div1(spark, data_dir, views.COMBINED_REGIONS)
    )


def coverage_by_country(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Rank European countries and single-country regions in a single coverage report."""
    inputs = Inputs.at(spark, data_dir)
    area_names = areas.div1_areas(inputs.read("admin_areas"), inputs.read("countries"))
    return reports.country_report(inputs.area_cells(), area_names)


def contiguous_states_coverage(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report coverage for the contiguous US states, with a total row."""
    states = reports.selected_areas_with_total(
        coverage_by_div1(spark, data_dir, ["usa"]), CONTIGUOUS_STATES
    )
    return states.withColumnRenamed("div1_code", "state")


def world_coverage_by_country(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report coverage as a percentage of each country's total population, including unsurveyed cells."""
    inputs = Inputs.at(spark, data_dir)
    return reports.world_report(
        inputs.world_geopop(), inputs.read("world_areas"), inputs.signals()
    )


def coverage_by_land_area(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report coverage per first-level area, weighted by inhabited land in square kilometres instead of population."""
    inputs = Inputs.at(spark, data_dir)
    measures = measure_cells(inputs.read("population_grid")).select(
        "h3_index", "area", "lat"
    )
    assigned_cells = inputs.geopop().join(measures, "h3_index")
    cells = signals.area_cells(
        assigned_cells.drop("div2_code", "population"), inputs.signals()
    ).distinct()
    area_km2 = col("area") * (METRES_PER_DEGREE / 1000) ** 2 * cos(radians("lat"))
    return reports.weighted_coverage(
        cells, ["region", "div1_code"], area_km2
    ).selectExpr(
        "region",
        "div1_code",
        "covered AS covered_km2",
        "total AS total_km2",
        "try_divide(100 * covered, total) AS percent",
    )


def coverage_by_parent_cell(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Aggregate worldwide coverage to coarser H3 resolutions for zoomable maps."""
    inputs = Inputs.at(spark, data_dir)
    return reports.parent_cell_report(
        inputs.read("population_grid"), inputs.signals(), MAP_RESOLUTIONS
    )


def signal_agreement(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report each region's agreement between the explorer and mappers signals, and its unsurveyed population."""
    inputs = Inputs.at(spark, data_dir)
    return reports.signal_agreement(inputs.geopop(), inputs.signals())


def strict_coverage(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report covered population per region from raw data, with and without offline hotspots and weak or old uplinks."""
    inputs = Inputs.at(spark, data_dir)
    hotspots = inputs.newest_hotspots()
    responses = inputs.responses(detailed=True)
    return reports.strict_report(
        inputs.geopop(), hotspots, responses, STRICT_MIN_RSSI, STRICT_MAX_AGE_DAYS
    )


def publish_views(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Store the logs and cell assignments, publish all views over them, and return each view's row count."""
    inputs = Inputs.at(spark, data_dir)
    warehouse = Warehouse.fresh(spark, listed=True)
    refresh.refresh(warehouse, inputs, AS_OF, ["history", "geopop"])
    view_names = views.publish_views(
        warehouse, inputs.read("admin_areas"), inputs.read("countries")
    )
    return union_all(
        spark.table(warehouse.qualified(name)).agg(
            lit(name).alias("view_name"), count("*").alias("row_count")
        )
        for name in view_names
    )


def refresh_coverage(
    spark: SparkSession, data_dir: Location, now: datetime = AS_OF
) -> DataFrame:
    """Run all refresh steps on stored copies of the logs, and return each region's new stats and prior percentage."""
    inputs = Inputs.at(spark, data_dir)
    warehouse = Warehouse.fresh(spark, listed=True)
    refresh.refresh(warehouse, inputs, now)
    stats_before = reports.region_stats(
        signals.region_cells(warehouse.read(GEOPOP), inputs.signals())
    )
    stats_after = spark.table(warehouse.qualified("region_stats"))
    return stats_after.join(
        stats_before.selectExpr("region", "percent AS percent_before"), "region", "left"
    )


def coverage_from_downloads(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Build and publish all datasets from the downloads, and return a population breakdown per second-level area."""
    inputs = Inputs.at(spark, data_dir)
    workspace = inputs.with_fresh_warehouse()
    downloads.build_all(workspace.warehouse, inputs)
    return reports.div2_census(
        workspace.geopop(), workspace.signals(), workspace.warehouse.read("div2_areas")
    )
