"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from cellreach.sources.filesystem import FileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a local session without one gets a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cellreach-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def generate_unique_name(label: str) -> str:
    """Generate a unique name suitable for a directory or catalog database."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def broadcast_if_small(frame: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Spark overestimates the size of an aggregate over a large table, and would shuffle the other side of the join
    before runtime statistics are available. Larger DataFrames get no hint and are shuffled.
    """
    materialized = materialize(frame)
    return broadcast(materialized) if materialized.count() <= max_rows else materialized


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique temporary path under the checkpoint directory and delete it on exit."""
    temp_dir = f"{get_checkpoint_dir(spark)}/{generate_unique_name(label)}"
    try:
        yield temp_dir
    finally:
        FileSystem(spark, temp_dir).remove(temp_dir)


@contextmanager
def staged(
    frame: DataFrame, *partition_by: str, compression: str | None = None
) -> Iterator[DataFrame]:
    """Stage ``frame`` as Parquet until the context exits, so readers can use column and partition pruning."""
    with working_folder(frame.sparkSession, "staged") as staging_dir:
        frame.write.partitionBy(*partition_by).parquet(
            staging_dir, compression=compression
        )
        yield frame.sparkSession.read.schema(frame.schema).parquet(staging_dir).select(
            *frame.columns
        )
