"""End-to-end pipeline from downloaded files to published reports. Each stage reads the tables written upstream."""

from collections.abc import Iterable

from cellreach.config import SOURCES
from cellreach.jobs import assembly, ingest, population, views
from cellreach.jobs.running import run_concurrently
from cellreach.operators.columns import repartition_by_input_size
from cellreach.sources.feature_files import scan_features, scan_geopackages_in_parts
from cellreach.sources.logs import EXPLORER, MAPPERS, Log
from cellreach.sources.tables import InputTables
from cellreach.sources.warehouse import Warehouse


def load_population(
    warehouse: Warehouse, inputs: InputTables, extra_sources: Iterable[str] = ()
) -> None:
    """Load the population files, all later releases and any ``extra_sources`` in a single pass."""
    sources = [
        assembly.RELEASES,
        *(SOURCES[name] for name in ("population", *extra_sources)),
    ]
    features = repartition_by_input_size(
        scan_features(inputs.read("source_files"), sources), *ingest.FEATURE_KEY
    )
    release_features = scan_geopackages_in_parts(
        assembly.release_files(inputs.read("population_releases"))
    )
    ingest.load_features(warehouse, features.unionByName(release_features), sources)


def build_all(warehouse: Warehouse, inputs: InputTables) -> list[str]:
    """Load and assemble the grid and areas, assign the cells, publish the views, and return the view names.

    Tables are overwritten and the logs are seeded only once, so an interrupted run is safe to retry.
    """
    run_concurrently(
        warehouse.spark,
        lambda: load_population(warehouse, inputs, assembly.BOUNDARY_COLUMNS),
        lambda: ingest.load_countries(warehouse, inputs.read("countries")),
        lambda: Log(warehouse, EXPLORER).seed(inputs.read(EXPLORER.name)),
        lambda: Log(warehouse, MAPPERS).seed(inputs.read(MAPPERS.name)),
    )
    grid, admin_areas = run_concurrently(
        warehouse.spark,
        lambda: assembly.assemble_grid(warehouse),
        lambda: assembly.assemble_admin_areas(warehouse, inputs.read("admin_areas")),
    )
    population.build_geopop(warehouse, grid, admin_areas)
    return views.publish_views(warehouse, admin_areas, warehouse.read(ingest.COUNTRIES))
