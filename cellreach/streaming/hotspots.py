"""Streaming ingestion of hotspot list pages while a crawl is in progress."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, struct, when
from pyspark.sql.streaming import StreamingQuery

from cellreach.scratch import materialize
from cellreach.sources.hotspot_pages import parse_page_bodies
from cellreach.sources.merged import MergeOnReadTable
from cellreach.sources.warehouse import Warehouse
from cellreach.streaming import sinks

HOTSPOT_CELLS = "hotspot_cells"
STREAMED_UNREADABLE_PAGES = "streamed_unreadable_hotspot_pages"


def hotspot_cells(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the table of distinct hotspot counts, total and online, per crawl and cell."""
    return MergeOnReadTable(
        warehouse,
        HOTSPOT_CELLS,
        sinks.build_sum_sql("crawl_time, h3_index", "hotspots", "online_hotspots"),
    )


def get_unreadable_pages_table(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the quarantine table of distinct pages that the stream failed to parse."""
    return MergeOnReadTable(warehouse, STREAMED_UNREADABLE_PAGES)


def _extract_page_facts(pages: DataFrame) -> DataFrame:
    """Emit a row per hotspot entry with a cell, an extra row if it is ``online``, and a row per ``unreadable`` page."""
    entries = parse_page_bodies(pages, "address", "location_hex", "status").select(
        "crawl_time",
        when(col("hotspots").isNull(), struct(*pages.columns)).alias("unreadable"),
        explode_outer("hotspots").alias("entry"),
    )
    return entries.filter(
        "entry.location_hex != '' OR unreadable IS NOT NULL"
    ).selectExpr(
        "crawl_time",
        "unreadable",
        "entry.location_hex AS h3_index",
        "entry.address",
        "explode(IF(entry.status.online = 'online', array(false, true), array(false))) AS online",
    )


def count_hotspots(
    pages: DataFrame, warehouse: Warehouse, every_seconds: int | None = None
) -> StreamingQuery:
    """Stream deduplicated page facts into :func:`hotspot_cells` and :func:`get_unreadable_pages_table`."""
    counts_table = hotspot_cells(warehouse)
    quarantine_table = get_unreadable_pages_table(warehouse)

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        new_facts = materialize(batch_df)
        count_deltas = new_facts.filter("unreadable IS NULL").selectExpr(
            "crawl_time",
            "h3_index",
            "bigint(address IS NOT NULL AND NOT online) AS hotspots",
            "bigint(address IS NOT NULL AND online) AS online_hotspots",
        )
        counts_table.merge(count_deltas, batch_id=batch_id)
        quarantine_table.merge(
            new_facts.filter("unreadable IS NOT NULL").select("unreadable.*"),
            batch_id=batch_id,
        )
        return True

    return sinks.start(
        sinks.deduplicate_stream(_extract_page_facts(pages)),
        write_batch,
        warehouse,
        HOTSPOT_CELLS,
        every_seconds,
    )
