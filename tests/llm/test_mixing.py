"""Test raking (iterative proportional fitting) against NumPy and check the sampled proportions."""

import functools

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cellreach.llm import mixing, queries
from cellreach.llm.mixing import Target
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
    add_conflicting_columns,
)
from tests.support import rows


def make_strata_df(spark, token_counts: dict[tuple, int]):
    records = [(list(stratum), count) for stratum, count in token_counts.items()]
    return spark.createDataFrame(records, "stratum array<string>, tokens long")


def collect_probabilities(raked_df) -> dict[tuple, float]:
    return {tuple(row.stratum): row.probability for row in raked_df.collect()}


@pytest.mark.parametrize("few_strata", [mixing.FEW_STRATA, 0])
def test_raking_matches_iterative_matrix_scaling(spark, monkeypatch, few_strata):
    monkeypatch.setattr(mixing, "FEW_STRATA", few_strata)
    token_counts = np.array([[900.0, 100, 300], [200, 700, 300]])
    expected = token_counts.copy()
    for _ in range(200):
        expected *= 500 * np.array([0.2, 0.3, 0.5]) / expected.sum(axis=0)
        expected *= 500 * np.array([[0.7], [0.3]]) / expected.sum(axis=1, keepdims=True)
    strata_df = make_strata_df(
        spark,
        {
            ("ab"[i], "xyz"[j]): int(count)
            for (i, j), count in np.ndenumerate(token_counts)
        },
    )
    targets = [
        Target("source", {"a": 7, "b": 3, "absent": 5}),
        Target("lang", {"x": 0.2, "y": 0.3}),
    ]
    actual = collect_probabilities(mixing.rake(strata_df, targets, 0.2))
    assert [actual[key] for key in sorted(actual)] == pytest.approx(
        (expected / token_counts).ravel(), abs=1e-4
    )


def test_fully_samples_undersized_stratum_and_excludes_zero_target_stratum(
    spark, caplog
):
    strata_df = make_strata_df(spark, {("a",): 10, ("b",): 890, ("c",): 100})
    actual = collect_probabilities(
        mixing.rake(strata_df, [Target("source", {"a": 0.5, "b": 0.5})], 0.2)
    )
    assert actual == pytest.approx({("a",): 1, ("b",): 100 / 890, ("c",): 0})
    assert "1 values of source miss their target" in caplog.text


def test_first_target_takes_precedence_on_conflict(spark, caplog):
    strata_df = make_strata_df(spark, {("a", "x"): 500, ("b", "y"): 500})
    actual = collect_probabilities(
        mixing.rake(
            strata_df, [Target("source", {"a": 0.8}), Target("lang", {"x": 0.1})], 0.5
        )
    )
    assert (
        actual == pytest.approx({("a", "x"): 0.8, ("b", "y"): 0.2})
        and "2 values of lang" in caplog.text
    )


def test_sample_matches_target_marginals_with_skewed_and_null_sources(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 3 = 0 THEN 'big' WHEN id % 7 > 0 THEN string(id % 7) END AS source",
        "IF(id % 3 = 0 AND id % 11 > 1 OR id % 11 > 6, 'en', 'fr') AS lang",
        "id % 5 = 0 AS topic",
        "1 + id % 13 AS words",
    )
    targets = [
        Target("source", exponent=0),
        Target("lang", {"en": 0.3}),
        Target("topic", {"true": 0.4}),
    ]
    mixed_df = mixing.mix(add_conflicting_columns(docs_df), targets, col("words"), 0.25)
    assert mixed_df.columns == add_conflicting_columns(
        docs_df
    ).columns and not uses_python_udf(mixed_df)
    sample_pdf = mixed_df.toPandas()
    assert sample_pdf.words.sum() == pytest.approx(0.25 * 7 * 60_000, rel=0.03)
    for column, proportions in {
        "source": [1 / 8] * 8,
        "lang": [0.3, 0.7],
        "topic": [0.6, 0.4],
    }.items():
        word_counts = sample_pdf.groupby(column, dropna=False).words.sum()
        assert list(word_counts / word_counts.sum()) == pytest.approx(
            proportions, abs=0.015
        )
    resampled_df = mixing.mixing_plan(
        docs_df.repartition(5), targets, col("words"), 0.25
    ).where("kept")
    assert rows(resampled_df, "doc_id") == sorted(zip(sample_pdf.doc_id))


def test_sample_is_identical_without_broadcast_joins(spark, monkeypatch):
    docs_df = spark.range(500).selectExpr(
        "id AS doc_id", "nullif(id % 7 DIV 3, 2) AS source"
    )
    build_plan = functools.partial(
        mixing.mixing_plan, docs_df, [Target("source", exponent=0)], lit(1), 0.3
    )
    broadcast_rows = rows(build_plan())
    monkeypatch.setattr(mixing, "FEW_STRATA", 0)
    assert rows(build_plan()) == broadcast_rows


def test_edge_case_rows_and_empty_input(spark):
    def build_plan(records):
        targets = [
            Target(mixing.topic_from_keywords("text")),
            Target(col("doc_id") < 2),
        ]
        return mixing.mixing_plan(
            documents(spark, records), targets, mixing.word_count("text"), 1.0
        )

    actual = rows(
        build_plan(
            [
                *enumerate(EDGE_CASE_TEXTS),
                (7, EDGE_CASE_TEXTS[7]),
                (None, "MIT License, see a@b.c"),
            ]
        )
    )
    assert actual[0] == (None, ["legal", None], 4, 1.0, True)
    assert [row[2] for row in actual[1:]] == [0, 0, 0, 1, 3, 3, 1, 120_000, 120_000]
    assert [row[4] for row in actual[1:]] == [False] * 2 + [True] * 7
    assert rows(build_plan([])) == []


def test_sample_corpus_is_calibrated_to_targets(spark, data_dir):
    plan_pdf = queries.source_mixing(spark, data_dir).toPandas()
    expected = plan_pdf.n_tokens * plan_pdf.probability
    assert len(plan_pdf) == 1_000 and expected.sum() == pytest.approx(
        plan_pdf.n_tokens.sum() / 2, rel=1e-3
    )
    assert expected[plan_pdf.lang == "en"].sum() == pytest.approx(
        expected.sum() / 2, rel=1e-3
    )
    by_source = expected.groupby(plan_pdf.source).sum()
    smoothed = plan_pdf.groupby("source").n_tokens.sum() ** 0.5
    assert list(by_source / by_source.sum()) == pytest.approx(
        list(smoothed / smoothed.sum()), rel=1e-3
    )
