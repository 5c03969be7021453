"""Test batch slicing, salted joins, connected components, sampling and the optimizer."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from cellreach.llm import batches, components, groups, training
from tests.llm.corpus import find_connected_components
from tests.support import rows


@given(st.lists(st.integers(0, 20)), st.integers(1, 25))
def test_slices_cover_input_within_budget(weights, budget):
    chunks = [
        weights[batch_slice]
        for batch_slice in batches.bounded_slices(np.array(weights, int), budget)
    ]
    assert sum(chunks, []) == weights
    assert all(len(chunk) == 1 or sum(chunk) <= budget for chunk in chunks)


@given(st.lists(st.integers(0, 5)), st.integers(1, 6))
def test_rebatching_does_not_split_groups(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    chunks = [
        batch["key"].to_pylist()
        for batch in batches.rebatch_by_group(table.to_batches(batch_size), ["key"])
    ]
    assert sum(chunks, []) == sorted(keys)
    assert all(
        previous[-1] != current[0] for previous, current in itertools.pairwise(chunks)
    )


def test_skewed_key_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(9_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    aggregated_df = groups.with_group_aggregate(
        df, "copies", F.sum, lit(1), key="key", spread_by="id"
    )
    joined_df = groups.salted_left_join(
        df, session.range(1).selectExpr("id AS key", "3000L AS copies"), "key", "id"
    )
    for result_df in (aggregated_df, joined_df):
        result_pdf = result_df.select(
            spark_partition_id().alias("task"), "copies"
        ).toPandas()
        assert len(result_pdf) == 9_000 and (result_pdf.copies == 3_000).sum() == 3_000
        assert result_pdf.task.value_counts().max() < 1_600


def test_connected_components_of_path_star_and_random_graphs(spark, monkeypatch):
    rng = random.Random(3)
    edges = list(itertools.pairwise(rng.sample(range(-200, 200), 400)))
    edges += [(1_500, leaf) for leaf in range(1_000, 2_000)]
    edges += [
        (rng.randrange(3_000, 3_300), rng.randrange(3_000, 3_300)) for _ in range(150)
    ]
    calls = []
    original_materialize = components.materialize
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df: calls.append(1) or original_materialize(df),
    )
    result_df = components.connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    expected = find_connected_components(itertools.chain(*edges), edges)
    assert rows(result_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
    assert len(calls) <= 12


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    ids_df = spark.range(5_000).toDF("doc_id")
    sample = rows(training.bounded_sample(ids_df, 300))
    assert len(sample) == 300 and sample == rows(
        training.bounded_sample(ids_df.repartition(7), 300)
    )
    assert training.bounded_sample(ids_df, 5_000).count() == 5_000


def test_folds_are_assigned_by_crc32_of_id(spark):
    ids_df = spark.createDataFrame([(None,), *zip(range(-5, 20))], "doc_id long")
    expected = [
        (None, False),
        *((n, zlib.crc32(str(n).encode()) % 4 == 2) for n in range(-5, 20)),
    ]
    assert rows(ids_df.select("doc_id", training.in_fold("doc_id", 2, 4))) == expected


def test_minimize_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1.0, 30.0, 900.0])
    optimum = np.array([3.0, -2.0, 0.5])
    actual = training.minimize(
        lambda x: (curvature @ (x - optimum) ** 2, 2 * curvature * (x - optimum)),
        np.zeros(3),
    )
    assert actual == pytest.approx(optimum, abs=1e-3)
