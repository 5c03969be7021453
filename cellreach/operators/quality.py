"""Data quality checks for the coverage logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from cellreach.functions import cells
from cellreach.operators.columns import with_columns_evaluated_once
from cellreach.scratch import broadcast_if_small


def _find_invalid_ids(log: DataFrame, grid: DataFrame) -> DataFrame:
    """Return the distinct ids in a log that are invalid or missing from the grid."""
    ids = log.filter("h3_index != ''").select("h3_index").distinct()
    return (
        with_columns_evaluated_once(ids, cell=cells.hex_to_long("h3_index"))
        .join(grid.selectExpr("h3_index", "true AS on_grid"), "h3_index", "left")
        .select(
            "h3_index",
            cells.is_valid(col("cell")).alias("valid"),
            col("on_grid").isNull().alias("off_grid"),
        )
        .filter("off_grid OR NOT valid")
    )


def log_faults(logs: DataFrame, grid: DataFrame) -> DataFrame:
    """Return the ``(log_name, h3_index, flag, update_time)`` rows that fail a check, with the first failure ``reason``.

    Duplicates are collapsed into one row with a ``copies`` count. Flags are counted in one row per cell and timestamp,
    which detects conflicts without a second pass. Each distinct id is validated once, so the log is not shuffled by cell.
    """
    flag_counts = logs.groupBy("log_name", "h3_index", "update_time").agg(
        count_if("flag").alias("trues"),
        count_if(~col("flag")).alias("falses"),
        count_if(col("flag").isNull()).alias("unknowns"),
    )
    reason = """
        CASE WHEN coalesce(h3_index, '') = '' THEN 'missing_id' WHEN NOT valid THEN 'bad_id'
             WHEN flag IS NULL THEN 'null_flag' WHEN trues > 0 AND falses > 0 THEN 'conflict'
             WHEN off_grid THEN 'off_grid' WHEN copies > 1 THEN 'repeated' END"""
    return (
        flag_counts.join(
            broadcast_if_small(_find_invalid_ids(logs, grid)), "h3_index", "left"
        )
        .selectExpr(
            "*",
            "stack(3, true, trues, false, falses, NULL, unknowns) AS (flag, copies)",
        )
        .selectExpr(
            "log_name",
            "h3_index",
            "flag",
            "update_time",
            "copies",
            f"{reason} AS reason",
        )
        .filter("copies > 0 AND reason IS NOT NULL")
    )
