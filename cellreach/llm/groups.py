"""Salted joins and group aggregations that stay distributed when keys are skewed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, pmod, xxhash64

from cellreach.operators.ranking import NUM_SALT_BUCKETS

_SALT_COLUMN = "_slice"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    num_salts = max(NUM_SALT_BUCKETS, shuffle_partitions(df.sparkSession))
    return df.withColumn(_SALT_COLUMN, pmod(xxhash64(spread_by), lit(num_salts)))


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which must have one row per key. Both may be of any size.

    Rows are salted by hashing ``spread_by``, and each lookup row is replicated to the salts that occur for its key.
    """
    salted_df = _with_salt(df, spread_by)
    salted_lookup_df = (
        salted_df.select(key, _SALT_COLUMN).distinct().join(lookup_df, key)
    )
    return salted_df.join(salted_lookup_df, [key, _SALT_COLUMN], "left").drop(
        _SALT_COLUMN
    )


def with_group_aggregate(
    df: DataFrame,
    name: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    key: str,
    spread_by: str,
) -> DataFrame:
    """Add ``agg_func(value)`` over all rows with the same non-null key; ``agg_func`` must be sum, min or max.

    A plain window would pull a whole group into one task. Here it only sees one partial aggregate per key and salt.
    """
    salted_df = _with_salt(df, spread_by)
    partial_aggs = salted_df.groupBy(key, _SALT_COLUMN).agg(agg_func(value).alias(name))
    final_aggs = partial_aggs.withColumn(
        name, agg_func(col(name)).over(Window.partitionBy(key))
    )
    return salted_df.join(final_aggs, [key, _SALT_COLUMN]).drop(_SALT_COLUMN)
