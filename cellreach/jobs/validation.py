"""Quarantine invalid input records for inspection."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from cellreach.functions import projections, wkt
from cellreach.jobs.running import write_report
from cellreach.operators.columns import union_all
from cellreach.operators.quality import log_faults
from cellreach.operators.shapes import make_valid, parse_features
from cellreach.scratch import materialize
from cellreach.sources.logs import EXPLORER, MAPPERS
from cellreach.sources.warehouse import Warehouse

LOG_FAULTS = "log_faults"
MALFORMED_FEATURES = "malformed_features"
UNKNOWN_CRS = "unknown_coordinate_systems"


def quarantine_log_faults(
    warehouse: Warehouse,
    explorer_log: DataFrame,
    mappers_log: DataFrame,
    grid: DataFrame,
) -> DataFrame:
    """Overwrite the quarantine table with invalid entries from both coverage logs, and report counts by reason."""
    logs = union_all(
        log.select(
            lit(layout.name).alias("log_name"),
            "h3_index",
            col(layout.flag).alias("flag"),
            "update_time",
        )
        for log, layout in ((explorer_log, EXPLORER), (mappers_log, MAPPERS))
    )
    faults = warehouse.replace(
        LOG_FAULTS, log_faults(logs, grid), "Faulty entries of the coverage logs"
    )
    counts = faults.groupBy("log_name", "reason").agg(
        count("*").alias("entries"), F.sum("copies").alias("rows")
    )
    write_report(
        warehouse, f"{LOG_FAULTS}_by_reason", "Faulty log entries of each kind", counts
    )
    return faults


def repair_or_quarantine(
    warehouse: Warehouse, features: DataFrame, key: str
) -> DataFrame:
    """Return the features that have a complete ``wkt``, parsed into a valid ``geometry`` with its measures.

    Features that cannot be parsed or repaired overwrite the quarantine table.
    """
    repaired = make_valid(parse_features(features, key))
    result_df = materialize(
        repaired.withColumn("wkt", when(col("geometry").isNull(), col("wkt")))
    )
    invalid_df = result_df.filter(wkt.status("wkt").isin("malformed", "ok")).select(
        *features.columns
    )
    warehouse.replace(
        MALFORMED_FEATURES,
        invalid_df,
        "Staged features whose shape could not be parsed or repaired",
    )
    return result_df.filter("geometry IS NOT NULL").drop("wkt")


def report_unknown_crs(warehouse: Warehouse, features: DataFrame) -> None:
    """Report the number of staged features in each unsupported coordinate reference system."""
    counts = features.filter(~projections.is_supported("crs")).groupBy("crs").count()
    write_report(
        warehouse,
        UNKNOWN_CRS,
        "Staged features in an unknown coordinate system",
        counts,
        logging.WARNING,
    )
