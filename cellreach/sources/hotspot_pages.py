"""Parse landed pages of the hotspot list: ``(page_id, crawl_time, request_cursor, body)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, posexplode, when

from cellreach.functions import text, times
from cellreach.operators.columns import with_columns_evaluated_once, ensure_parallelism

HOTSPOT_FIELDS = {
    "address": "string",
    "lat": "double",
    "lng": "double",
    "location_hex": "string",
    "status": "struct<online: string>",
    "timestamp_added": "string",
}


def parse_page_bodies(pages_df: DataFrame, *fields: str) -> DataFrame:
    """Parse each body into ``hotspots`` (the given fields, or all) and ``next_cursor`` (null on the last page).

    ``hotspots`` is null if the page is malformed: the entire body must be a JSON object with a ``data`` array.
    """
    schema = (
        "struct<"
        + ", ".join(
            f"{name}: {HOTSPOT_FIELDS[name]}" for name in fields or HOTSPOT_FIELDS
        )
        + ">"
    )
    parsed_df = with_columns_evaluated_once(
        pages_df, listing=text.parse_json_listing(col("body"), "data", schema, "cursor")
    )
    return parsed_df.selectExpr(
        *pages_df.columns,
        "listing.data AS hotspots",
        "nullif(listing.cursor, '') AS next_cursor",
    )


def parse_deduplicated_pages(pages_df: DataFrame, *fields: str) -> DataFrame:
    """Parse pages with :func:`parse_page_bodies` and deduplicate them by ``page_id``.

    Only malformed pages keep their body, so for all others the deduplication shuffles just the parsed fields.
    """
    parsed_df = parse_page_bodies(ensure_parallelism(pages_df, "page_id"), *fields)
    return parsed_df.withColumn(
        "body", when(isnull("hotspots"), col("body"))
    ).dropDuplicates(["page_id"])


def filter_latest_crawl(pages_df: DataFrame) -> DataFrame:
    """Return the pages from the latest crawl, including malformed ones."""
    return pages_df.filter(
        col("crawl_time") == pages_df.select(F.max("crawl_time")).scalar()
    )


def unreadable(parsed_df: DataFrame) -> DataFrame:
    """Return the raw columns of pages with no parseable hotspot list."""
    return parsed_df.filter(col("hotspots").isNull()).select(
        "page_id", "crawl_time", "request_cursor", "body"
    )


def explode_hotspots(parsed_df: DataFrame) -> DataFrame:
    """Explode valid pages into one typed row per entry. A hotspot listed on two pages produces two rows."""
    return parsed_df.select(
        "page_id", "crawl_time", posexplode("hotspots").alias("entry_no", "entry")
    ).select(
        "page_id",
        "entry_no",
        "crawl_time",
        "entry.address",
        "entry.lat",
        "entry.lng",
        "entry.location_hex",
        (col("entry.status.online") == "online").alias("online"),
        times.parse_timestamp(col("entry.timestamp_added")).alias("timestamp_added"),
    )
