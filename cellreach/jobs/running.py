"""Shared job utilities for logging metrics, writing reports and running independent writes concurrently."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cellreach.sources.warehouse import Warehouse

logger = logging.getLogger("cellreach")

_PREVIEW_ROWS = 10


def log_metrics(
    title: str, metrics: Mapping[str, object], level: int = logging.INFO
) -> None:
    """Log metrics as ``name=value`` pairs on a single line."""
    logger.log(
        level,
        "%s: %s",
        title,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )


def write_report(
    warehouse: Warehouse,
    table: str,
    title: str,
    df: DataFrame,
    level: int = logging.INFO,
) -> DataFrame:
    """Write a report of any size to a table and return it, logging its row count, location and a preview."""
    report_df = warehouse.replace(table, df, title)
    if logger.isEnabledFor(level) and (
        preview := report_df.coalesce(1).take(_PREVIEW_ROWS)
    ):
        row_count = len(preview) if len(preview) < _PREVIEW_ROWS else report_df.count()
        logger.log(
            level, "%s: %d rows in %s", title, row_count, warehouse.folder(table)
        )
        for row in preview:
            log_metrics(table, row.asDict(), level)
    return report_df


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, since running small ones sequentially underutilizes the cluster."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
