"""Queries that assign cells and hotspots to administrative areas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cellreach.jobs import population
from cellreach.operators import areas, crawls, geopop
from cellreach.operators.columns import ensure_parallelism
from cellreach.operators.spatial_join import join_within
from cellreach.plans.inputs import Inputs, Location
from cellreach.sources.county_pages import scan_fixed_width
from cellreach.sources.warehouse import Warehouse


def build_geopop(
    spark: SparkSession, data_dir: Location, regions: Iterable[str] | None = None
) -> DataFrame:
    """Store every populated cell once per second-level area that contains its centroid, with codes and population."""
    inputs = Inputs.at(spark, data_dir)
    grid = inputs.read("population_grid")
    admin_areas = inputs.read("admin_areas")
    return population.build_geopop(Warehouse.fresh(spark), grid, admin_areas, regions)


def build_world_geopop(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Store every populated cell worldwide with all attributes of the area that contains its centroid."""
    inputs = Inputs.at(spark, data_dir)
    return population.build_world_geopop(
        Warehouse.fresh(spark),
        inputs.read("population_grid"),
        inputs.read("world_areas"),
    )


def enrich_boundaries(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Enrich each second-level area with the code and name of its state, province or country."""
    inputs = Inputs.at(spark, data_dir)
    return areas.enrich_boundaries(
        inputs.read("admin_areas"), inputs.read("countries")
    ).drop("geography")


def hotspots_within_areas(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Join each hotspot from the latest crawl to every area, at any level, that contains its coordinates."""
    inputs = Inputs.at(spark, data_dir)
    admin_areas = inputs.read("admin_areas")
    points = crawls.distinct_hotspots(
        inputs.newest_hotspots(), "lng", "lat"
    ).withColumnRenamed("lng", "lon")
    matched = join_within(
        points, geopop.get_area_geometries(admin_areas, "area_id"), ["area_id"]
    )
    return matched.join(admin_areas, "area_id").select(
        "address", "area_id", "region", "layer", "code"
    )


def audit_cell_assignment(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the populated cells that match no area or multiple areas, with the reason."""
    inputs = Inputs.at(spark, data_dir)
    return population.audit_assignment(
        inputs.read("population_grid"), inputs.read("admin_areas")
    )


def compare_boundary_versions(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Break down each official first-level area's cells and population by country in the world boundaries."""
    tables = map(
        Inputs.at(spark, data_dir).read,
        ("population_grid", "admin_areas", "world_areas"),
    )
    return geopop.compare_versions(*tables)


def translate_county_codes(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each county's HASC code and census population from the latest fetched page, with its grid population."""
    inputs = Inputs.at(spark, data_dir)
    counties = (
        inputs.read("admin_areas")
        .filter("region = 'usa' AND layer = 'div2'")
        .selectExpr("code AS fips")
    )
    lines = scan_fixed_width(ensure_parallelism(inputs.read("county_pages"), "page_id"))
    return geopop.translate_county_codes(counties, lines, inputs.geopop(["usa"]))
