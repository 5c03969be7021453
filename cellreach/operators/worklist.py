"""Select, prioritise and batch the cells for an uplink survey, and list the child cells to request."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_if,
    explode,
    isnull,
    lit,
    unix_micros,
    when,
)

from cellreach.functions import cells
from cellreach.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY
from cellreach.operators.ranking import with_row_numbers


def last_seen(mappers_log: DataFrame) -> DataFrame:
    """Return the latest probe timestamp for each cell, regardless of the result."""
    return (
        mappers_log.filter("h3_index IS NOT NULL")
        .groupBy("h3_index")
        .agg(F.max("update_time").alias("last_seen"))
    )


def probe_status(geopop: DataFrame, mappers_log: DataFrame) -> DataFrame:
    """Return ``(region, h3_index, last_seen)`` per region and cell; ``last_seen`` is null if it was never probed."""
    return (
        geopop.join(last_seen(mappers_log), "h3_index", "left")
        .select("region", "h3_index", "last_seen")
        .distinct()
    )


def is_expired(now: datetime, expiry_days: Column) -> Column:
    """Return whether a probe is at least ``expiry_days`` old. With 0 (no expiry set), every probe counts as expired."""
    if now.tzinfo is None:
        raise ValueError("now needs a time zone")
    age_micros = unix_micros(lit(now)) - unix_micros("last_seen")
    is_stale = age_micros >= expiry_days * (SECONDS_PER_DAY * MICROS_PER_SECOND)
    return col("last_seen").isNotNull() & ((expiry_days == 0) | is_stale)


def due_reason(now: datetime, expiry_days: int | None) -> Column:
    """Return ``add`` if the cell was never probed, ``refresh`` if its last probe has expired, and null otherwise."""
    return when(isnull("last_seen"), "add").when(
        is_expired(now, lit(expiry_days or 0)), "refresh"
    )


def due_cells(status: DataFrame, now: datetime, expiry_days: int | None) -> DataFrame:
    """Return the cells due for probing, with the ``reason``."""
    reason = due_reason(now, expiry_days).alias("reason")
    return status.select("region", "h3_index", reason, "last_seen").filter(
        "reason IS NOT NULL"
    )


def dry_run(status: DataFrame, now: datetime, expiries: Iterable[int]) -> DataFrame:
    """Count the cells a survey would retain, add and refresh, per region and expiry setting."""
    probed = col("last_seen").isNotNull()
    expired = is_expired(now, col("expire_days"))
    return (
        status.withColumn("expire_days", explode(lit(sorted(set(expiries)))))
        .groupBy("region", "expire_days")
        .agg(
            count_if(probed & ~expired).alias("retain_cells"),
            count_if(~probed).alias("add_cells"),
            count_if(expired).alias("refresh_cells"),
            F.min(when(expired, col("last_seen"))).alias("earliest_refresh"),
            F.max(when(expired, col("last_seen"))).alias("latest_refresh"),
        )
    )


def assign_batches(pending_cells: DataFrame, batch_size: int) -> DataFrame:
    """Order each region's pending cells, unprobed first and then the stalest, and split them into batches.

    A region gets as few batches as ``batch_size`` allows. Their sizes differ by at most one, larger ones first.
    """
    if batch_size < 1:
        raise ValueError("the batch size must be positive")
    ranked = with_row_numbers(
        pending_cells, "region", [asc_nulls_first("last_seen"), "h3_index"]
    )
    return ranked.selectExpr(
        *pending_cells.columns,
        "row_no AS queue_no",
        f"(group_size + {batch_size} - 1) DIV {batch_size} AS _batches",
        "group_size DIV _batches AS _small",
        "group_size % _batches AS _large_batches",
        """1 + IF(row_no <= _large_batches * (_small + 1),
                  (row_no - 1) DIV (_small + 1), (row_no - 1 - _large_batches) DIV _small) AS batch_no""",
    ).drop("_batches", "_small", "_large_batches")


def explode_child_cells(parents: DataFrame) -> DataFrame:
    """Explode each distinct cell into one ``(h3_index, child_index, is_center)`` row per child."""
    child = col("child")
    return (
        parents.select("h3_index")
        .distinct()
        .withColumn("cell", cells.hex_to_long("h3_index"))
        .select("h3_index", explode(cells.get_children(col("cell"))).alias("child"))
        .select(
            "h3_index",
            cells.long_to_hex(child).alias("child_index"),
            (cells.get_digit(child, cells.PROBE_RESOLUTION) == 0).alias("is_center"),
        )
    )
