"""Maintain the tables for the population grid and its assignment to administrative areas."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from cellreach.config import REGIONS, resolve_names
from cellreach.functions.numbers import sum_or_zero
from cellreach.jobs.running import log_metrics, write_report, run_concurrently
from cellreach.operators import deliveries, geopop
from cellreach.operators.areas import filter_regions
from cellreach.operators.measures import measure_cells
from cellreach.scratch import materialize
from cellreach.sources.warehouse import Warehouse

GRID = "population_grid"
GEOPOP = "geopop"
WORLD_GEOPOP = "world_geopop"
REJECTED_DELIVERIES = "rejected_population_features"


def _range_partition_and_sort(df: DataFrame, *sort_keys: str) -> DataFrame:
    # Materialize first: range partitioning samples its input, which would otherwise run the spatial join twice.
    return (
        materialize(df).repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )


def build_geopop(
    warehouse: Warehouse,
    grid: DataFrame,
    admin_areas: DataFrame,
    regions: Iterable[str] | None = None,
) -> DataFrame:
    """Assign cells to areas in the given regions (default: all) and overwrite those regions' existing rows.

    Returns the rows written for the selected regions. The table is partitioned by region and sorted by area and cell.
    """
    selected_regions = None
    if regions:
        regions_with_areas = [
            row.region for row in admin_areas.select("region").distinct().collect()
        ]
        selected_regions = resolve_names(
            "region", regions, {*REGIONS, *regions_with_areas}
        )
    assignments = geopop.assign_cells(
        grid, filter_regions(admin_areas, selected_regions)
    )
    built_regions = set(selected_regions or REGIONS)
    if selected_regions and warehouse.exists(GEOPOP):
        assignments = assignments.unionByName(
            warehouse.read(GEOPOP).filter(~col("region").isin(selected_regions))
        )
        built_regions.update(warehouse.properties(GEOPOP)["regions"])
    table = warehouse.replace(
        GEOPOP,
        _range_partition_and_sort(assignments, "region", "div2_code", "h3_index"),
        "Populated cells with the administrative areas that contain them",
        partition_by=["region"],
        properties={"regions": sorted(built_regions)},
    )
    write_report(
        warehouse,
        f"{GEOPOP}_by_region",
        "Cells assigned in each region",
        table.groupBy("region").count(),
    )
    return filter_regions(table, selected_regions)


def build_world_geopop(
    warehouse: Warehouse, grid: DataFrame, world_areas: DataFrame
) -> DataFrame:
    """Overwrite the worldwide cell assignment table, sorted by country and cell."""
    assignments = _range_partition_and_sort(
        geopop.assign_world_cells(grid, world_areas), "gid_0", "h3_index"
    )
    table = warehouse.replace(
        WORLD_GEOPOP,
        assignments,
        "Populated cells of the world with their administrative areas",
    )
    log_metrics("cells assigned worldwide", {"count": table.count()})
    return table


def audit_assignment(grid: DataFrame, admin_areas: DataFrame) -> DataFrame:
    """Return the cells that match zero or multiple second-level areas, and log control totals for the whole grid."""
    audited = materialize(geopop.audit_assignment(grid, admin_areas))
    conditions = {
        "grid": lit(True),
        "assigned": col("area_count") > 0,
        "unassigned": col("area_count") == 0,
    }
    totals = [
        metric
        for name, cond in conditions.items()
        for metric in (
            count_if(cond).alias(f"{name}_cells"),
            sum_or_zero("population", cond).alias(f"{name}_people"),
        )
    ]
    log_metrics("control totals", audited.agg(*totals).first().asDict())
    return audited.filter("area_count != 1")


def merge_delivery(warehouse: Warehouse, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery into the grid table and quarantine its invalid rows. Returns each cell's merge outcome."""
    indexed = deliveries.index_delivery(delivery)

    def upsert_grid() -> DataFrame:
        merged = materialize(deliveries.upsert_delivery(warehouse.read(GRID), indexed))
        store_grid(warehouse, merged)
        return merged.drop("geography")

    return run_concurrently(
        warehouse.spark,
        upsert_grid,
        lambda: quarantine(warehouse, REJECTED_DELIVERIES, indexed),
    )[0]


def quarantine(warehouse: Warehouse, table_name: str, indexed: DataFrame) -> None:
    """Overwrite a quarantine table with the rejected population rows and report counts by rejection reason."""
    rejected = indexed.withColumn("reason", deliveries.rejection_reason()).filter(
        "reason IS NOT NULL"
    )
    counts = (
        warehouse.replace(table_name, rejected, "Population rows that were rejected")
        .groupBy("reason")
        .count()
    )
    write_report(
        warehouse,
        f"{table_name}_by_reason",
        "Rejected population rows",
        counts,
        logging.WARNING,
    )


def store_grid(warehouse: Warehouse, grid: DataFrame, *extra_columns: str) -> DataFrame:
    """Overwrite the grid table, precomputing each cell's area and centroid so that readers need not parse its WKT."""
    cells = measure_cells(grid).select(
        "h3_index", "population", "geography", "area", "lon", "lat", *extra_columns
    )
    observation = Observation()
    observed = cells.observe(
        observation, count("*").alias("cells"), F.sum("population").alias("people")
    )
    table = warehouse.replace(GRID, observed, "People per inhabited cell")
    log_metrics("stored the grid", observation.get)
    return table
