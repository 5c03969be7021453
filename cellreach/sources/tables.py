"""Input tables, each stored as a Parquet file or directory and read with an explicit schema."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "population_grid": "h3_index string, population bigint, geography string",
    "population_features": "fid bigint, population double, wkt string",
    "boundary_features": (
        "feature_id bigint, source string, crs string, code string, name_bytes binary, encoding string,"
        " class_code double, wkt string"
    ),
    "source_files": "file_name string, source string, content binary",
    "population_releases": "release_id bigint, file_name string, content binary",
    "county_pages": "page_id bigint, fetched_at timestamp, html string",
    "admin_areas": (
        "area_id bigint, region string, layer string, code string, parent_code string, abbr string, name string,"
        " geography string"
    ),
    "world_areas": (
        "uid bigint, gid_0 string, name_0 string, gid_1 string, name_1 string, gid_2 string, name_2 string,"
        " geography string"
    ),
    "countries": "iso string, iso_lower string, emoji string, unicode string, name string",
    "hotspot_pages": "page_id bigint, crawl_time timestamp, request_cursor string, body string",
    "probe_responses": "child_index string, status int, body string, fetched_at timestamp",
    "explorer_updates": "h3_index string, explorer_coverage boolean, update_time timestamp",
    "mappers_updates": "h3_index string, mappers_coverage boolean, update_time timestamp",
}


@dataclass(frozen=True)
class InputTables:
    """Reader for the input tables in ``folder``, each stored as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a directory or a glob. Use a glob so that single-file tables also match.
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(self.folder).rstrip("/"))
        return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")
