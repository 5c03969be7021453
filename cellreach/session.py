"""Spark session setup and default configuration for the coverage jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs share many stages. These two settings let each stage's generated code be compiled and JIT-warmed once.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state has one row per cell or response and never expires, so store it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the project defaults. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("cellreach").config(
        map=DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def small_arrow_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python workers to about ``size`` bytes, unless a limit is already set."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BATCH_SETTING, size)
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_SETTING)
