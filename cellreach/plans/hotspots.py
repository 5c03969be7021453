"""Queries over crawls of the hotspot list."""

from pyspark.sql import DataFrame, SparkSession

from cellreach.jobs import snapshots
from cellreach.operators import crawls, grid
from cellreach.plans.inputs import Inputs, Location
from cellreach.scratch import materialize
from cellreach.sources.hotspot_pages import explode_hotspots
from cellreach.sources.logs import EXPLORER, Log
from cellreach.sources.warehouse import Warehouse


def scan_hotspot_pages(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Parse the raw pages into one typed row per hotspot entry, quarantining malformed pages."""
    parsed_pages = materialize(Inputs.at(spark, data_dir).pages())
    snapshots.quarantine_pages(Warehouse.fresh(spark), parsed_pages)
    return explode_hotspots(parsed_pages)


def hotspot_counts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count pages, hotspots and covered cells per crawl."""
    return crawls.crawl_counts(Inputs.at(spark, data_dir).pages("location_hex"))


def hotspot_cells(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each crawl's snapshot of distinct cells with the crawl timestamp, including incomplete crawls."""
    return crawls.hotspot_cells(Inputs.at(spark, data_dir).pages("location_hex"))


def load_explorer_snapshots(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Append each complete crawl's cells to a stored copy of the explorer log, and return the appended rows."""
    inputs = Inputs.at(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    Log(warehouse, EXPLORER).seed(inputs.read("explorer_updates"))
    return snapshots.load_snapshots(warehouse, inputs.read("hotspot_pages"))


def crawl_page_chains(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each valid page's position in its pagination cursor chain, and flag broken chains."""
    return crawls.page_chains(Inputs.at(spark, data_dir).pages("location_hex"))


def superfluous_hotspots(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count the latest crawl's redundant hotspots (all but one in each cell) per second-level area."""
    inputs = Inputs.at(spark, data_dir)
    hotspots = crawls.distinct_hotspots(inputs.newest_hotspots(), "location_hex")
    return crawls.superfluous_hotspots(hotspots, inputs.geopop())


def index_hotspots(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute H3 indexes from the latest crawl's hotspot coordinates, and compare them with the reported cells."""
    hotspots = crawls.distinct_hotspots(
        Inputs.at(spark, data_dir).newest_hotspots(), "lng", "lat", "location_hex"
    )
    return grid.index_points(hotspots, "lng", "lat").selectExpr(
        "address",
        "location_hex",
        "h3_index",
        "h3_index = nullif(location_hex, '') AS agrees",
    )
