"""Streaming jobs that run over the input tables until all available data is processed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cellreach.config import EXPIRY_DAYS, SERVICE_EXPIRY_DAYS
from cellreach.functions.numbers import sum_or_zero
from cellreach.jobs import refresh, views
from cellreach.jobs.running import run_concurrently
from cellreach.operators.signals import get_latest_status
from cellreach.operators.worklist import due_cells, due_reason
from cellreach.plans.inputs import AS_OF, Inputs, Location
from cellreach.scratch import materialize
from cellreach.sources.logs import EXPLORER, MAPPERS, Log
from cellreach.sources.warehouse import Warehouse
from cellreach.streaming import hotspots, probe_log, responses
from cellreach.streaming.replay import replay

STREAMED_SINCE = datetime(2024, 2, 23, tzinfo=UTC)


def stream_append_log(
    spark: SparkSession, data_dir: Location, instalments: int = 2
) -> DataFrame:
    """Backfill an empty log with batches of probe results, restarting the stream per batch, and return the log."""
    warehouse = Warehouse.fresh(spark)
    probe_results = Inputs.at(spark, data_dir).read("mappers_updates")
    replay(
        probe_results,
        "update_time",
        instalments,
        lambda stream: probe_log.append_to_log(stream, warehouse),
    )
    return Log(warehouse, MAPPERS).read()


def stream_into_reports(
    spark: SparkSession,
    data_dir: Location,
    since: datetime = STREAMED_SINCE,
    now: datetime = AS_OF,
) -> DataFrame:
    """Publish views over probes before ``since``, stream in the rest, and return statistics and workload by region."""
    inputs = Inputs.at(spark, data_dir)
    run_inputs = inputs.with_fresh_warehouse()
    probe_results = inputs.read("mappers_updates")
    warehouse = run_inputs.warehouse
    is_streamed = col("update_time") >= since
    run_concurrently(
        spark,
        lambda: Log(warehouse, MAPPERS).seed(probe_results.filter(~is_streamed)),
        lambda: Log(warehouse, EXPLORER).seed(inputs.read("explorer_updates")),
        lambda: refresh.refresh(warehouse, inputs, now, ["geopop"]),
    )
    views.publish_views(warehouse, inputs.read("admin_areas"), inputs.read("countries"))
    stats_view = warehouse.qualified("region_stats")
    stats_before = materialize(
        spark.table(stats_view).selectExpr("region", "percent AS percent_before")
    )
    replay(
        probe_results.filter(is_streamed),
        "update_time",
        2,
        lambda stream: probe_log.append_to_log(stream, warehouse),
    )

    probe_stats = (
        Log(warehouse, MAPPERS)
        .read()
        .groupBy("h3_index")
        .agg(F.max("update_time"), count("*"))
    )
    cells = run_inputs.geopop().select("region", "h3_index").distinct()
    workload = (
        cells.join(
            probe_stats.toDF("h3_index", "last_seen", "rows"), "h3_index", "left"
        )
        .groupBy("region")
        .agg(
            count(due_reason(now, EXPIRY_DAYS)).alias("due_cells"),
            sum_or_zero("rows").alias("log_rows"),
        )
    )
    stats_after = spark.table(stats_view).drop("earliest_update_time")
    return stats_after.join(stats_before, "region", "left").join(
        workload, "region", "right"
    )


def stream_latest_state(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Stream the mappers log and return the latest uplink status for each cell."""
    warehouse = Warehouse.fresh(spark)
    probe_log.keep_latest_state(
        Inputs.at(spark, data_dir).stream("mappers_updates"), warehouse
    ).awaitTermination()
    return probe_log.latest_state(warehouse).read()


def stream_coverage_by_div1(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Stream the mappers log and return coverage by first-level administrative area."""
    inputs = Inputs.at(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    probe_stream = inputs.stream("mappers_updates")
    probe_log.start_div1_report_stream(
        probe_stream, warehouse, inputs.geopop(), inputs.read("explorer_updates")
    ).awaitTermination()
    return warehouse.read(probe_log.LIVE_DIV1_REPORT)


def stream_hotspot_cells(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Stream the raw hotspot pages and return hotspot counts per crawl and cell."""
    pages = Inputs.at(spark, data_dir).spread_stream("hotspot_pages", "page_id")
    warehouse = Warehouse.fresh(spark)
    hotspots.count_hotspots(pages, warehouse).awaitTermination()
    return hotspots.hotspot_cells(warehouse).read()


def stream_probe_health(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Stream the raw probe responses and return the request rate and hit, throttling and error counts per hour."""
    warehouse = Warehouse.fresh(spark)
    response_stream = Inputs.at(spark, data_dir).spread_stream(
        "probe_responses", "child_index", "fetched_at"
    )
    responses.watch_health(response_stream, warehouse).awaitTermination()
    return responses.read_health(warehouse)


def survey_service(
    spark: SparkSession, data_dir: Location, now: datetime = AS_OF
) -> DataFrame:
    """Run the streaming survey over the probe responses and return the latest status logged for each due cell."""
    inputs = Inputs.at(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    due = due_cells(inputs.probe_status(), now, SERVICE_EXPIRY_DAYS)
    response_stream = inputs.spread_stream(
        "probe_responses", "child_index", "fetched_at"
    )
    responses.start_mappers_log_stream(
        response_stream, warehouse, due
    ).awaitTermination()
    return get_latest_status(Log(warehouse, MAPPERS).read())
