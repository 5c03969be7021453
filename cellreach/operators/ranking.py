"""Ranking within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from cellreach.scratch import broadcast_if_small, materialize

NUM_SALT_BUCKETS = 256


def salt(*columns: str) -> Column:
    """Hash ``columns`` into one of ``NUM_SALT_BUCKETS`` values, so the salt is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(NUM_SALT_BUCKETS))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    salt_by: str,
    **sums: Column
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their rank as ``place`` and ``sums`` over the whole group.

    Rows are salted on ``salt_by`` and first ranked per salt bucket, so the final ranking processes at most
    ``NUM_SALT_BUCKETS * limit`` rows per group, regardless of group size.
    """
    salted_window = Window.partitionBy(*keys, "_salt")
    group_window = Window.partitionBy(*keys)
    candidates = (
        df.withColumn("_salt", salt(salt_by))
        .withColumns(
            {"_place": row_number().over(salted_window.orderBy(*order_by))}
            | {name: F.sum(value).over(salted_window) for name, value in sums.items()}
        )
        .filter(col("_place") <= limit)
    )
    is_first_in_bucket = col("_place") == 1
    return (
        candidates.withColumns(
            {"place": row_number().over(group_window.orderBy(*order_by))}
            | {
                name: F.sum(when(is_first_in_bucket, col(name))).over(group_window)
                for name in sums
            }
        )
        .filter(col("place") <= limit)
        .drop("_salt", "_place")
    )


def with_row_numbers(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``row_no`` and the ``group_size`` per non-null ``key``. ``order_by`` must define a total order.

    A window would sort each group in a single task. Range partitioning distributes the sort across the cluster, and
    only one count per partition and group goes through a window.
    """
    sorted_df = materialize(
        df.repartitionByRange(key, *order_by)
        .sortWithinPartitions(key, *order_by)
        .withColumns(
            {"_part": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(key)
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_part")) - col("_rows")
    offsets = broadcast_if_small(
        sorted_df.groupBy(key, "_part")
        .agg(count("*").alias("_rows"), F.min("_position").alias("_first"))
        .withColumns(
            {
                "_offset": preceding_rows - col("_first") + 1,
                "group_size": F.sum("_rows").over(group_window),
            }
        )
    )
    row_no = (col("_position") + col("_offset")).alias("row_no")
    return sorted_df.join(offsets, [key, "_part"]).select(
        *df.columns, row_no, "group_size"
    )
