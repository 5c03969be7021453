"""Shared training utilities: held-out folds, bounded sampling, distributed aggregation and an L-BFGS optimiser."""

import math
import pickle
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from cellreach.llm.documents import uniform
from cellreach.scratch import materialize

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]
Block = tuple[np.ndarray, ...]
# Applies a function to every block and sums the results.
BlockAggregator = Callable[[Callable[[Block], np.ndarray]], np.ndarray]

_TASK_BYTES = 32 * 1024 * 1024


def in_fold(id_col: str, fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``folds``, equals ``fold``. False for null ids."""
    return (crc32(col(id_col).cast("string").cast("binary")) % folds).eqNullSafe(fold)


def bounded_sample(rows: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Uniformly sample at most ``max_rows`` rows by hashing ``doc_id``. Inputs within the limit are returned in full."""
    sample_key = uniform(seed, "doc_id")
    # Pre-filter so the final sort receives roughly max_rows rows, regardless of the number of tasks.
    candidates = rows.filter(sample_key * rows.count() < 1.2 * max_rows + 100)
    return materialize(candidates.orderBy(sample_key, *rows.columns).limit(max_rows))


def fit_on_blocks[Model](
    rows: DataFrame,
    size: int,
    to_blocks: Callable[[pa.RecordBatch], Iterable[Block]],
    fit: Callable[[BlockAggregator], Model],
) -> Model:
    """Run ``fit`` with an aggregator over the materialized ``rows`` (``size`` bytes), which stay on the executors.

    Each aggregation is a Spark job. If the rows fit in one partition, a single task runs the whole fit to avoid those jobs.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"block": [pickle.dumps(block)]})
            for batch in batches
            for block in to_blocks(batch)
        )

    def fit_partition(partition: Iterable[Block]) -> list[Model]:
        local_blocks = list(partition)
        return [fit(lambda block_fn: sum(map(block_fn, local_blocks)))]

    n_partitions = max(1, math.ceil(size / _TASK_BYTES))
    serialized = (
        rows.coalesce(n_partitions)
        .sortWithinPartitions(*rows.columns)
        .mapInArrow(serialize_blocks, "block binary")
    )
    blocks = serialized.rdd.map(lambda row: pickle.loads(row.block))
    if n_partitions == 1:
        return blocks.mapPartitions(fit_partition).collect()[0]
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit(lambda block_fn: blocks.map(block_fn).treeReduce(np.add))
    finally:
        blocks.unpersist()


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(values / 2))


def minimize(
    objective: Objective, start: np.ndarray, tolerance: float = 1e-9
) -> np.ndarray:
    """Run L-BFGS until the loss stops decreasing. ``objective`` must return a non-negative loss and its gradient."""
    params, history = start, deque(maxlen=10)
    loss, gradient = objective(params)
    while True:
        step = -_newton_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if not loss - trial[0] > tolerance * max(1.0, loss):
            return params + step
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
