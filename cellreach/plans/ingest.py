"""Queries that scan source files and ingest the public sources into tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    lit,
    map_keys,
    sort_array,
)

from cellreach.config import SOURCES
from cellreach.functions import geometry, text, wkt
from cellreach.functions.numbers import round_to_long
from cellreach.jobs import assembly, downloads, ingest, population
from cellreach.operators.columns import union_all
from cellreach.plans.inputs import Inputs, Location
from cellreach.scratch import materialize
from cellreach.sources.feature_files import attributes_as_json, scan_features
from cellreach.sources.warehouse import Warehouse


def _load_sources(
    spark: SparkSession,
    data_dir: Location,
    sources: Sequence[str] | None,
    columns: str,
    **options
) -> DataFrame:
    """Load sources into a fresh warehouse, union their tables, and select the feature key and the given columns."""
    files = Inputs.at(spark, data_dir).read("source_files")
    load_result = ingest.load_files(Warehouse.fresh(spark), files, sources, **options)
    output_columns = [*ingest.FEATURE_KEY, *columns.split()]
    empty_df = files.limit(0).selectExpr(
        "file_name", "0L AS feature_no", "source", "0L AS stored_vertices"
    )
    tables = [
        table.select(
            *(name for name in output_columns if name in table.columns)
        ).withColumn("source", lit(source))
        for source, table in load_result.tables.items()
    ]
    return union_all(tables or [empty_df]).select(*output_columns)


def ingest_population_grid(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Load the population GeoPackages, reprojecting hexagons to degrees, rounding counts and deriving cell ids."""
    return _load_sources(
        spark, data_dir, ["population"], "h3_index population geography lon lat"
    )


def ingest_europe_boundaries(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Load the European NUTS areas from GeoJSON, with integer class codes and repaired geometries."""
    columns = "nuts_id levl_code cntr_code name_latn mount_type urbn_type coast_type geography area"
    return _load_sources(spark, data_dir, ["nuts"], columns)


def ingest_canada_boundaries(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Load provinces and census divisions from Latin-1 encoded shapefiles in a conic projection."""
    columns = "source pruid prename preabbr cduid cdname geography area lon lat"
    return _load_sources(spark, data_dir, ["can_province", "can_census"], columns)


def ingest_australia_boundaries(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Load states and local government areas from shapefiles, dropping features without a geometry."""
    columns = "source ste_code21 ste_name21 lga_code21 lga_name21 geography area"
    return _load_sources(spark, data_dir, ["aus_state", "aus_lga"], columns)


def ingest_world_boundaries(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Load the worldwide administrative areas from GeoPackages."""
    return _load_sources(
        spark, data_dir, ["world"], "gid_0 name_0 gid_1 name_1 geography area"
    )


def ingest_row_range(
    spark: SparkSession, data_dir: Location, start: int = 1, rows: int = 3
) -> DataFrame:
    """Load a range of each file's features into the test namespace, and return their original vertex counts."""
    features = _load_sources(
        spark,
        data_dir,
        None,
        "source stored_vertices",
        start=start,
        rows=rows,
        test=True,
    )
    return features.withColumnRenamed("stored_vertices", "vertex_count")


def scan_source_features(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return metadata for each raw feature: CRS, field names, ring and vertex counts, and bounding box."""
    feature_metadata = materialize(
        scan_features(Inputs.at(spark, data_dir).read("source_files")).select(
            *ingest.FEATURE_KEY,
            "crs",
            concat_ws(",", sort_array(array_distinct(map_keys("attributes")))).alias(
                "field_names"
            ),
            coalesce(geometry.ring_count("geometry"), lit(0))
            .cast("long")
            .alias("ring_count"),
            coalesce(geometry.vertex_count("geometry"), lit(0))
            .cast("long")
            .alias("vertex_count"),
            *geometry.bounds("geometry"),
            "source",
            "error",
        )
    )
    ingest.record_unreadable_files(Warehouse.fresh(spark), feature_metadata)
    return feature_metadata.filter("error IS NULL").drop("source", "error")


def _scan_format(
    spark: SparkSession, data_dir: Location, file_format: str
) -> DataFrame:
    sources = [
        source for source in SOURCES.values() if source.file_format == file_format
    ]
    serialized_columns = {
        "attributes": attributes_as_json(),
        "wkt": wkt.to_wkt("geometry"),
    }
    scanned = scan_features(
        Inputs.at(spark, data_dir).read("source_files"), sources
    ).withColumns(serialized_columns)
    features = materialize(
        scanned.select(
            *ingest.FEATURE_KEY, "source", "crs", *serialized_columns, "error"
        )
    )
    ingest.record_unreadable_files(Warehouse.fresh(spark), features)
    return features.filter("error IS NULL").drop("error")


def scan_geojson(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Read raw GeoJSON features, with attributes as typed JSON and unrepaired geometries as WKT."""
    return _scan_format(spark, data_dir, "geojson")


def scan_geopackage(spark: SparkSession, data_dir: Location) -> DataFrame:
    """The raw features of the GeoPackage sources, in each file's own coordinate system."""
    return _scan_format(spark, data_dir, "geopackage")


def scan_shapefile(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Read raw shapefile features, decoding text with each source's configured encoding."""
    return _scan_format(spark, data_dir, "shapefile")


def ingest_county_table(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Load the fixed-width county tables from the scraped web pages as typed rows."""
    pages = Inputs.at(spark, data_dir).read("county_pages")
    return ingest.load_counties(Warehouse.fresh(spark), pages).drop("fetched_at")


def load_country_codes(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Load the country lookup table, adding the alias codes UK and EL."""
    return ingest.load_countries(
        Warehouse.fresh(spark), Inputs.at(spark, data_dir).read("countries")
    )


def load_public_sources(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Load all public sources, and report the number of records read, dropped and written for each."""
    return ingest.load_public_sources(
        Warehouse.fresh(spark), Inputs.at(spark, data_dir)
    )


def assemble_admin_areas(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Load the boundary files of all regions into the single administrative area table used for cell assignment."""
    inputs = Inputs.at(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    ingest.load_files(warehouse, inputs.read("source_files"), assembly.BOUNDARY_COLUMNS)
    return assembly.assemble_admin_areas(warehouse, inputs.read("admin_areas"))


def assemble_population_grid(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Build the grid from all population files and releases, keeping each cell's latest value and its provenance."""
    warehouse = Warehouse.fresh(spark)
    downloads.load_population(warehouse, Inputs.at(spark, data_dir))
    return assembly.assemble_grid(warehouse).drop("area")


def recast_staged_features(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return staged features with a non-null geometry, decoding names and rounding class codes to integers."""
    return (
        Inputs.at(spark, data_dir)
        .read("boundary_features")
        .filter("wkt IS NOT NULL")
        .select(
            "feature_id",
            "source",
            "code",
            text.decode_text(col("name_bytes"), col("encoding")).alias("name"),
            round_to_long(col("class_code")).alias("class_code"),
        )
    )


def merge_population_delivery(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Upsert the staged population deliveries into a stored copy of the grid, and return each cell's merge outcome."""
    inputs = Inputs.at(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    population.store_grid(warehouse, inputs.read("population_grid"))
    return population.merge_delivery(warehouse, inputs.read("population_features"))
