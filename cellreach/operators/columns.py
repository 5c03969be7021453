"""Small helpers for building plans."""

import functools
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

_ROW_GROUP_BYTES = 64 * 1024 * 1024
_MIN_TASK_BYTES = 32 * 1024
_DECODED_TASK_BYTES = 16 * 1024 * 1024
_UNKNOWN_SIZE = 2**63 - 1


def with_columns_evaluated_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns so that each is evaluated once per row, where it is declared.

    A filter or join on an ordinary derived column is pushed down with the column's whole expression copied into
    it, which parses a shape or a JSON body several times over. Nothing is pushed below the output of a generator.
    """
    names = ", ".join(f"`{name}`" for name in columns)
    return frame.withColumns(columns).selectExpr(
        f"* EXCEPT ({names})", f"inline(array(struct({names})))"
    )


def estimate_input_bytes(frame: DataFrame) -> int:
    """The size of the tables that a frame reads."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def repartition_by_input_size(frame: DataFrame, *key: str) -> DataFrame:
    """Shuffle decoded rows evenly by a key with many values, into as many tasks as their input calls for."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    size = estimate_input_bytes(frame)
    if size >= _UNKNOWN_SIZE:
        return frame.hint("rebalance", *key)
    return frame.repartition(max(cores, size // _DECODED_TASK_BYTES), *key)


def ensure_parallelism(
    frame: DataFrame, *key: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Prepare a table for work that is costly per byte, such as parsing shapes.

    A Parquet row group is read by one task. A table that is too small and has too few files to keep the cores busy is
    dealt out by a key with many values. Any other is left where it is, as is a stream unless ``sized_like`` a table.
    """
    sized = frame if sized_like is None else sized_like
    if sized.isStreaming:
        return frame
    size = estimate_input_bytes(sized)
    cores = frame.sparkSession.sparkContext.defaultParallelism
    if size >= cores * _ROW_GROUP_BYTES or len(sized.inputFiles()) >= cores:
        return frame
    return frame.repartition(min(cores, math.ceil((size + 1) / _MIN_TASK_BYTES)), *key)


def select_sql(statement: str, **relations: DataFrame) -> DataFrame:
    """Run a statement whose ``{placeholders}`` stand for the given DataFrames."""
    return next(iter(relations.values())).sparkSession.sql(statement, **relations)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of one or more frames, matched by column name; a column that a frame lacks is null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )
