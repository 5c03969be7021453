"""Assign populated cells to administrative areas with a spatial join on each cell's centroid."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from cellreach.functions import wkt
from cellreach.functions.numbers import sum_or_zero
from cellreach.operators.areas import div2_areas, lookup_parents
from cellreach.operators.columns import ensure_parallelism
from cellreach.operators.measures import measure_cells
from cellreach.operators.spatial_join import join_within
from cellreach.scratch import materialize

GEOPOP_COLUMNS = ("region", "h3_index", "div1_code", "div2_code", "population")


def get_area_geometries(areas: DataFrame, key_col: str) -> DataFrame:
    """Return the key column and parsed ``geometry`` of each area with a non-null ``geography``."""
    return ensure_parallelism(areas.filter("geography IS NOT NULL"), key_col).select(
        key_col, wkt.parse("geography").alias("geometry")
    )


def _get_div2_geometries(admin_areas: DataFrame) -> DataFrame:
    return get_area_geometries(admin_areas.filter(col("layer") == "div2"), "area_id")


def assign_cells(grid: DataFrame, admin_areas: DataFrame) -> DataFrame:
    """Return one row of ``GEOPOP_COLUMNS`` per cell and second-level area that contains its centroid."""
    assigned = join_within(
        measure_cells(grid), _get_div2_geometries(admin_areas), ["area_id"]
    )
    with_area_codes = assigned.join(
        div2_areas(admin_areas).drop("geography"), "area_id"
    )
    return lookup_parents(with_area_codes, admin_areas).select(*GEOPOP_COLUMNS)


def assign_world_cells(
    grid: DataFrame, world_areas: DataFrame, key_col: str = "uid"
) -> DataFrame:
    """Return one row per cell and area that contains its centroid, with all of the area's attributes."""
    attributes = world_areas.drop("geography")
    assigned = join_within(
        measure_cells(grid), get_area_geometries(world_areas, key_col), [key_col]
    ).select("h3_index", "population", key_col)
    return assigned.join(attributes, key_col).select(
        "h3_index", *attributes.columns, "population"
    )


def audit_assignment(grid: DataFrame, admin_areas: DataFrame) -> DataFrame:
    """Count the second-level areas containing each cell and report a ``problem`` unless there is exactly one.

    The shell of each polygon with holes is joined as a separate geometry, so the same pass distinguishes a cell in a
    hole (such as a lake) from one outside every area (such as at sea).
    """
    geometries = _get_div2_geometries(admin_areas).selectExpr(
        "area_id",
        """posexplode(concat(array(geometry),
                             transform(filter(geometry, piece -> size(piece) > 1), piece -> array(slice(piece, 1, 1)))))
           AS (shell_no, geometry)""",
    )
    assigned = join_within(
        measure_cells(grid), geometries, ["area_id", "shell_no"], "left"
    )
    matched_region = when(col("shell_no") == 0, col("region"))
    area_count = count(matched_region)
    problem = (
        when(F.min(matched_region) != F.max(matched_region), "cross_region")
        .when(area_count > 1, "overlap")
        .when(area_count == 0, when(count("area_id") > 0, "hole").otherwise("outside"))
    )
    return (
        assigned.join(admin_areas.select("area_id", "region"), "area_id", "left")
        .groupBy("h3_index")
        .agg(
            problem.alias("problem"),
            area_count.alias("area_count"),
            F.max("population").alias("population"),
        )
    )


def compare_versions(
    grid: DataFrame, admin_areas: DataFrame, world_areas: DataFrame
) -> DataFrame:
    """Aggregate cells and population by official first-level area and world country; a null key means no match."""
    centroids = materialize(
        measure_cells(grid).select("h3_index", "population", "area", "lon", "lat")
    )
    group_cols = ["region", "div1_code", "gid_0"]
    return (
        centroids.select("h3_index", "population")
        .join(
            assign_cells(centroids, admin_areas).select(
                "h3_index", "region", "div1_code"
            ),
            "h3_index",
            "left",
        )
        .join(
            assign_world_cells(centroids, world_areas).select("h3_index", "gid_0"),
            "h3_index",
            "left",
        )
        .distinct()
        .groupBy(*group_cols)
        .agg(count("*").alias("cells"), sum_or_zero("population").alias("population"))
        .withColumn(
            "share",
            try_divide(
                "population",
                F.sum("population").over(Window.partitionBy(*group_cols[:2])),
            ),
        )
    )


def translate_county_codes(
    counties: DataFrame, county_lines: DataFrame, geopop: DataFrame
) -> DataFrame:
    """Map each county ``fips`` to the HASC code and census population of its latest record, and its grid population."""
    latest_records = county_lines.groupBy("fips").agg(
        max_by(
            struct("hasc", "pop_2010"), struct("fetched_at", "page_id", "line_no")
        ).alias("line")
    )
    county_population = geopop.groupBy(col("div2_code").alias("fips")).agg(
        F.sum("population").alias("people")
    )
    return (
        counties.join(latest_records, "fips", "left")
        .join(county_population, "fips", "left")
        .select(
            "fips",
            "line.hasc",
            "line.pop_2010",
            coalesce("people", lit(0)).alias("grid_population"),
        )
    )
