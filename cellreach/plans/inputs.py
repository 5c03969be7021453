"""Access to a directory's input tables and the derived DataFrames shared by most queries."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cellreach.jobs.population import GEOPOP, WORLD_GEOPOP
from cellreach.operators import areas, geopop, signals, worklist
from cellreach.operators.columns import ensure_parallelism
from cellreach.sources import hotspot_pages, probe_responses
from cellreach.sources.logs import EXPLORER, MAPPERS, Log
from cellreach.sources.tables import InputTables
from cellreach.sources.warehouse import Warehouse

# Default reference timestamp for computing probe age.
AS_OF = datetime(2024, 3, 1, tzinfo=UTC)


class Inputs(InputTables):
    """Input tables and common derived DataFrames. All are lazy; nothing is cached between queries."""

    @staticmethod
    def at(spark: SparkSession, location: "Location") -> "Inputs":
        """Create an ``Inputs`` for a directory, or return an existing instance unchanged."""
        return location if isinstance(location, Inputs) else Inputs(spark, location)

    def with_fresh_warehouse(self) -> "Workspace":
        """Create a workspace over the same directory, with a new empty warehouse registered in the catalog."""
        return Workspace(
            self.spark, self.folder, Warehouse.fresh(self.spark, listed=True)
        )

    def geopop(self, regions: Iterable[str] | None = None) -> DataFrame:
        """Spatially join populated cells to second-level areas, returning one row per cell and containing area."""
        return geopop.assign_cells(
            self.read("population_grid"),
            areas.filter_regions(self.read("admin_areas"), regions),
        )

    def world_geopop(self) -> DataFrame:
        """Spatially join populated cells to worldwide areas, returning one row per cell and containing area."""
        return geopop.assign_world_cells(
            self.read("population_grid"), self.read("world_areas")
        )

    def signals(self) -> DataFrame:
        """Return the current coverage state of every cell in either log."""
        return signals.build_cell_signals(
            self.read("explorer_updates"), self.read("mappers_updates")
        )

    def area_cells(self, regions: Iterable[str] | None = None) -> DataFrame:
        """Return the surveyed rows of :meth:`geopop` with their coverage flags."""
        return signals.area_cells(self.geopop(regions), self.signals())

    def region_cells(self) -> DataFrame:
        """Return one row per region and surveyed cell, with its coverage state."""
        return signals.region_cells(self.geopop(), self.signals())

    def probe_status(self) -> DataFrame:
        """Return the latest probe timestamp for each cell in each region."""
        return worklist.probe_status(self.geopop(), self.read("mappers_updates"))

    def pages(self, *fields: str) -> DataFrame:
        """Deduplicate the hotspot pages and parse the given hotspot fields (all by default)."""
        return hotspot_pages.parse_deduplicated_pages(
            self.read("hotspot_pages"), *fields
        )

    def newest_hotspots(self) -> DataFrame:
        """Return the hotspot entries from the latest crawl."""
        pages = hotspot_pages.filter_latest_crawl(self.read("hotspot_pages"))
        return hotspot_pages.explode_hotspots(
            hotspot_pages.parse_deduplicated_pages(pages)
        )

    def responses(self, detailed: bool = False) -> DataFrame:
        """Return the classified uplink responses, including per-uplink fields if ``detailed`` is set."""
        return probe_responses.classify_responses(
            self.read("probe_responses"), detailed
        )

    def spread_stream(self, name: str, *partition_keys: str) -> DataFrame:
        """Stream a table of JSON bodies, repartitioning by key if it has too few row groups to use all cores."""
        return ensure_parallelism(
            self.stream(name), *partition_keys, sized_like=self.read(name)
        )


@dataclass(frozen=True)
class Workspace(Inputs):
    """Input tables overridden by any tables, logs and cell assignments that jobs have written to ``warehouse``."""

    warehouse: Warehouse

    def read(self, name: str) -> DataFrame:
        """Read the named table or log from the warehouse, falling back to the input table."""
        layout = next(
            (layout for layout in (EXPLORER, MAPPERS) if layout.name == name), None
        )
        if layout and self.warehouse.partitions(self.warehouse.folder(name)):
            return Log(self.warehouse, layout).read().select(*layout.schema.names)
        return (
            self.warehouse.read(name)
            if self.warehouse.exists(name)
            else super().read(name)
        )

    def geopop(self, regions: Iterable[str] | None = None) -> DataFrame:
        """Read the stored assignment of cells to second-level areas, computing it only if it is missing."""
        if self.warehouse.exists(GEOPOP):
            return areas.filter_regions(self.warehouse.read(GEOPOP), regions)
        return super().geopop(regions)

    def world_geopop(self) -> DataFrame:
        """Read the stored assignment of cells to worldwide areas, computing it only if it is missing."""
        return (
            self.warehouse.read(WORLD_GEOPOP)
            if self.warehouse.exists(WORLD_GEOPOP)
            else super().world_geopop()
        )

    def delivered(self) -> Inputs:
        """Return the original input tables without warehouse overrides."""
        return Inputs(self.spark, self.folder)


# A query's data source: a directory of input tables, or a workspace.
Location = str | Inputs
