"""Transform the loaded sources into the input tables for cell assignment.

Hexagons and area codes can repeat in the files. Deduplication keeps the last record by file name and feature number.
"""

import dataclasses
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    max_by,
    nullif,
    struct,
    trim,
    xxhash64,
)

from cellreach.config import SOURCES
from cellreach.jobs.ingest import FEATURE_KEY
from cellreach.jobs.population import quarantine, store_grid
from cellreach.jobs.running import write_report, run_concurrently
from cellreach.operators.columns import union_all
from cellreach.operators.deliveries import rejection_reason
from cellreach.scratch import materialize
from cellreach.sources.warehouse import Warehouse

ADMIN_AREAS = "admin_areas"
REGIONS_NOT_LOADED = "regions_not_loaded"
REJECTED_FEATURES = "rejected_grid_features"

RELEASES = dataclasses.replace(
    SOURCES["population"],
    name="released_population",
    description="People per cell in the later population releases",
    derived={
        "release_id": "bigint(substring_index(file_name, '/', 1))",
        "file_name": "substring(file_name, instr(file_name, '/') + 1)",
    },
)
POPULATION_TABLES = ("population", RELEASES.name)

AREA_COLUMNS = ("region", "layer", "code", "parent_code", "abbr", "name")

# SQL expressions that map each boundary source to ``AREA_COLUMNS``.
BOUNDARY_COLUMNS = {
    "nuts": (
        "'europe'",
        "get(array('div1', 'nuts1', 'div2', 'nuts3'), try_cast(levl_code AS int))",
        "nuts_id",
        "IF(levl_code = 0, NULL, cntr_code)",
        "NULL",
        "name_latn",
    ),
    "can_province": ("'canada'", "'div1'", "pruid", "NULL", "preabbr", "prename"),
    "can_census": ("'canada'", "'div2'", "cduid", "pruid", "NULL", "cdname"),
    "aus_state": ("'australia'", "'div1'", "ste_code21", "NULL", "NULL", "ste_name21"),
    "aus_lga": (
        "'australia'",
        "'div2'",
        "lga_code21",
        "ste_code21",
        "NULL",
        "lga_name21",
    ),
}


def _get_latest_features(features: DataFrame, *keys: str) -> DataFrame:
    value_columns = [
        name for name in features.columns if name not in (*keys, *FEATURE_KEY)
    ]
    latest = max_by(struct(*value_columns), struct(*FEATURE_KEY)).alias("last")
    return (
        features.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(latest)
        .select(*keys, "last.*")
    )


def release_files(releases: DataFrame) -> DataFrame:
    """Convert ``population_releases`` rows to ``RELEASES`` source files, prefixing names with the id for uniqueness."""
    return releases.selectExpr(
        "release_id || '/' || file_name AS file_name",
        f"'{RELEASES.name}' AS source",
        "content",
    )


def assemble_grid(warehouse: Warehouse) -> DataFrame:
    """Overwrite the grid table with each cell's latest valid feature and its valid feature count, ``features``.

    Releases take precedence over the ``population`` source files, with the highest id winning. Features with no cell,
    or with a null or negative population, are quarantined.
    """
    tables = (
        warehouse.read(name) for name in POPULATION_TABLES if warehouse.exists(name)
    )
    features = union_all([warehouse.spark.range(0).toDF("release_id"), *tables])
    record = struct("population", "geography", "area", "lon", "lat", *FEATURE_KEY)
    cells = (
        features.filter(rejection_reason().isNull())
        .groupBy("h3_index")
        .agg(
            max_by(record, struct("release_id", *FEATURE_KEY)).alias("last"),
            count("*").alias("features"),
        )
    )
    return run_concurrently(
        warehouse.spark,
        lambda: store_grid(
            warehouse,
            cells.select("h3_index", "last.*", "features"),
            *FEATURE_KEY,
            "features",
        ),
        lambda: quarantine(warehouse, REJECTED_FEATURES, features),
    )[0]


def assemble_admin_areas(warehouse: Warehouse, published_areas: DataFrame) -> DataFrame:
    """Overwrite ``admin_areas`` with the loaded boundaries of each region that has second-level areas loaded.

    Cell assignment requires those areas, so any other region falls back to ``published_areas`` and is reported. A
    missing name defaults to the area code. ``area_id`` hashes the region, layer and code, so it is stable on reload.
    """
    boundaries = [
        published_areas.limit(0).selectExpr(
            "'' AS file_name", "0L AS feature_no", *AREA_COLUMNS, "geography"
        )
    ]
    for source, expressions in BOUNDARY_COLUMNS.items():
        if warehouse.exists(source):
            columns = (
                f"string({expr}) AS {name}"
                for expr, name in zip(expressions, AREA_COLUMNS, strict=True)
            )
            boundaries.append(
                warehouse.read(source).selectExpr(*FEATURE_KEY, *columns, "geography")
            )
    latest_areas = _get_latest_features(
        union_all(boundaries), "region", "layer", "code"
    )
    loaded_regions = materialize(
        latest_areas.filter("layer = 'div2'").select("region").distinct()
    )
    named_areas = latest_areas.withColumn(
        "name", coalesce(nullif(trim("name"), lit("")), "code")
    )
    fallback_areas = published_areas.drop("area_id").join(
        loaded_regions, "region", "left_anti"
    )
    areas = named_areas.join(loaded_regions, "region", "left_semi").unionByName(
        fallback_areas
    )
    areas_with_ids = areas.select(
        xxhash64("region", "layer", "code").alias("area_id"), *AREA_COLUMNS, "geography"
    )
    title = "Regions without loaded second-level areas, which keep their published ones"
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            ADMIN_AREAS, areas_with_ids, "Official boundaries of all regions"
        ),
        lambda: write_report(
            warehouse,
            REGIONS_NOT_LOADED,
            title,
            fallback_areas.groupBy("region").count(),
            logging.WARNING,
        ),
    )[0]


def assemble_world_areas(warehouse: Warehouse) -> DataFrame:
    """Overwrite ``world_areas`` with the loaded worldwide boundaries and all of their attributes."""
    boundaries = warehouse.read("world").filter(
        "geography IS NOT NULL AND gid_0 IS NOT NULL"
    )
    attributes = boundaries.drop(
        *FEATURE_KEY, "uid", "area", "lon", "lat", "stored_vertices"
    ).columns
    areas = boundaries.select(xxhash64(*FEATURE_KEY).alias("uid"), *attributes)
    return warehouse.replace(
        "world_areas", areas, "Administrative areas of all countries"
    )
