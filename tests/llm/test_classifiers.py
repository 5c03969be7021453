"""Tests for the toxicity and quality classifiers. The toxic and low-quality examples are synthetic."""

import string
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cellreach.llm import quality, queries, toxicity, training
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import read_table, records, rows


def score_texts(spark, model, texts) -> list[float]:
    return [
        score
        for _, score in rows(
            documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
        )
    ]


def labels(spark, label_rows):
    return add_conflicting_columns(
        spark.createDataFrame(label_rows, "doc_id long, toxic int")
    )


@pytest.mark.parametrize(
    ("query", "label", "threshold", "least_f1"),
    [
        (queries.toxicity_scores, "toxic", 0.3, 0.9),
        (queries.quality_scores, "quality", 0.7, 0.99),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_root, tmp_path, query, label, threshold, least_f1
):
    data_dir = str(data_root / "sf0.1")
    y_true = {row["doc_id"]: row[label] for row in read_table(data_dir, "labels")}
    held_out_ids = [
        doc_id for doc_id in y_true if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    flipped = when(col("doc_id").isin(held_out_ids), 1 - col(label)).otherwise(
        col(label)
    )
    queries.read_table(spark, data_dir, "labels").withColumn(
        label, flipped
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")

    predictions = {row["doc_id"]: row for row in records(query(spark, data_dir))}
    assert len(predictions) == 10_000 and all(
        predictions[doc_id]["held_out"] for doc_id in held_out_ids
    )
    assert all(
        row["predicted"] == (row["score"] >= threshold) for row in predictions.values()
    )
    true_positives = sum(
        predictions[doc_id]["predicted"] * y_true[doc_id] for doc_id in held_out_ids
    )
    assert (
        2
        * true_positives
        / sum(
            predictions[doc_id]["predicted"] + y_true[doc_id] for doc_id in held_out_ids
        )
        > least_f1
    )
    flipped_label_scores = dict(rows(query(spark, str(tmp_path)), "doc_id", "score"))
    assert flipped_label_scores == pytest.approx(
        {doc_id: row["score"] for doc_id, row in predictions.items()}
    )


@pytest.fixture(scope="module")
def insult_model(spark):
    docs = [
        (n, generate_text(n) + " you nincompoop " * (n % 5 == 0) + generate_text(-n))
        for n in range(400)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (900, 0),
        (999, 1),
    ]
    return toxicity.fit_model(
        documents(spark, [*docs, docs[0], (900, None)]),
        labels(spark, label_rows),
        max_rows=200,
    )


def test_detects_toxic_phrase_at_any_position(spark, insult_model):
    long_text = generate_text(1_000, 100_000)
    scores = score_texts(
        spark,
        insult_model,
        ["You NINCOMPOOP!", f"{long_text} you nincompoop", long_text, *EDGE_CASE_TEXTS],
    )
    assert (
        min(scores[:2]) > 0.9 and 0 < max(scores[2:]) < 0.3 and scores[3] == scores[4]
    )


def test_drop_toxic_preserves_non_toxic_rows(spark, insult_model):
    docs = documents(
        spark, [(1, "fine"), (1, "fine"), (None, None), (2, "you nincompoop")]
    )
    assert rows(insult_model.drop_toxic(docs, 0.3)) == rows(docs)[:3]
    assert score_texts(spark, insult_model, []) == []


def fit_toxicity(spark, examples):
    """Fit a toxicity model on ``(doc_id, text, toxic)`` examples."""
    docs, label_rows = zip(
        *(((doc_id, text), (doc_id, toxic)) for doc_id, text, toxic in examples)
    )
    return toxicity.fit_model(documents(spark, docs), labels(spark, list(label_rows)))


TOXICITY_EXAMPLES = [
    (n, generate_text(n) + " you nincompoop" * (n % 5 == 0), int(n % 5 == 0))
    for n in range(200)
]
MANY_NGRAMS_TEXT = generate_text(0, 1_500, " ".join(string.ascii_lowercase))


def test_heavily_duplicated_training_text_counts_once(spark):
    baseline = fit_toxicity(spark, [*TOXICITY_EXAMPLES, (1_000, MANY_NGRAMS_TEXT, 1)])
    skewed = fit_toxicity(
        spark,
        TOXICITY_EXAMPLES + [(1_000 + n // 2, MANY_NGRAMS_TEXT, 1) for n in range(100)],
    )
    assert np.array_equal(
        skewed.slots, baseline.slots
    ) and skewed.weights == pytest.approx(baseline.weights)
    toxic_score, clean_score = score_texts(
        spark, skewed, [f"{generate_text(500)} you nincompoop", generate_text(500)]
    )
    assert toxic_score > 0.9 and clean_score < 0.3


def test_all_informative_ngrams_have_nonzero_weights(spark):
    model = fit_toxicity(
        spark,
        TOXICITY_EXAMPLES
        + [(1_000 + n, f"{MANY_NGRAMS_TEXT} {n}", 1) for n in range(100)],
    )
    toxic_score, clean_score = score_texts(
        spark, model, [f"{generate_text(500)} you nincompoop", generate_text(500)]
    )
    assert (
        toxic_score > 0.9
        and clean_score < 0.3
        and np.count_nonzero(model.weights) > 10_000
    )


def test_distributed_toxicity_training_matches_single_task(spark, monkeypatch):
    baseline = fit_toxicity(spark, TOXICITY_EXAMPLES)
    monkeypatch.setattr(training, "_TASK_BYTES", 5_000)
    distributed = fit_toxicity(spark, TOXICITY_EXAMPLES)
    assert [*distributed.weights, distributed.bias] == pytest.approx(
        [*baseline.weights, baseline.bias], abs=1e-4
    )


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0.01), ([(0, 1)], 0.99), ([(0, 1), (1, 0)], 0.5)]
)
def test_scores_are_constant_without_informative_features(spark, marks, expected):
    model = toxicity.fit_model(
        documents(spark, [(0, "a"), (1, "b")][: len(marks)]), labels(spark, marks)
    )
    assert score_texts(spark, model, ["a", None]) == pytest.approx([expected] * 2)


@pytest.mark.parametrize("good_share", [0.3, 0.8])
def test_detects_low_quality_text_without_negative_labels(spark, good_share):
    def make_text(seed: int, is_good: bool) -> str:
        clean_text = generate_text(seed, 40 + seed % 50)
        return (
            clean_text
            if is_good
            else [
                clean_text.upper(),
                clean_text.replace(" ", "$$$ "),
                clean_text[:12] * 40,
            ][seed % 3]
        )

    num_good = int(1_000 * good_share)
    docs = documents(
        spark,
        [(n, make_text(n, n < num_good)) for n in range(1_000)]
        + [(None, "x"), (0, make_text(0, True))],
    )
    positives = add_conflicting_columns(
        spark.createDataFrame(zip([None, 0, *range(0, num_good, 2)]), "doc_id long")
    )
    model = quality.fit_model(docs, positives, max_rows=800)
    assert model.prior == pytest.approx(good_share, abs=0.06)
    scores = score_texts(
        spark,
        model,
        [make_text(n, n % 2 == 0) for n in range(2_000, 2_200)] + EDGE_CASE_TEXTS,
    )
    assert (
        np.mean(
            [(score >= 0.7) == (n % 2 == 0) for n, score in enumerate(scores[:200])]
        )
        > 0.97
    )
    assert all(0 <= score <= 1 for score in scores) and scores[200] == scores[201]


def test_learns_rare_negatives_from_all_unlabelled_rows(spark, monkeypatch):
    def make_text(seed: int, is_good: bool) -> str:
        return (
            generate_text(seed)
            if is_good
            else generate_text(seed).upper().replace(" ", "$1! ")
        )

    sampled_ids = {
        doc_id
        for (doc_id,) in rows(
            training.bounded_sample(spark.range(1_000).toDF("doc_id"), 100)
        )
    }
    negative_ids = sorted(set(range(500, 1_000)) - sampled_ids)[:50]
    docs = documents(
        spark, [(n, make_text(n, n not in negative_ids)) for n in range(1_000)]
    )
    positives = spark.range(500)
    model = quality.fit_model(docs, positives.toDF("doc_id"), max_rows=100)
    good_score, bad_score = score_texts(
        spark, model, [make_text(2_000, True), make_text(2_000, False)]
    )
    assert good_score > 0.7 and bad_score < 0.3

    monkeypatch.setattr(training, "_TASK_BYTES", 100_000)
    monkeypatch.setattr(
        quality, "materialize", lambda df: training.materialize(df.repartition(3))
    )
    distributed = quality.fit_model(docs, positives.toDF("doc_id"), max_rows=100)
    assert [*distributed.weights, distributed.prior] == pytest.approx(
        [*model.weights, model.prior], abs=1e-3
    )


def test_repeated_long_passage_scores_as_low_quality(spark):
    def make_text(seed: int) -> str:
        return " ".join(
            generate_text(10 * seed + part * (seed % 4 > 0), 300) for part in range(8)
        )

    docs = documents(spark, [(n, make_text(n)) for n in range(400)])
    model = quality.fit_model(
        docs, spark.range(300).toDF("doc_id").filter("doc_id % 4 > 0")
    )
    scores = score_texts(spark, model, [make_text(n) for n in range(1_000, 1_040)])
    assert [score >= 0.7 for score in scores] == [n % 4 > 0 for n in range(40)]
    assert quality._count_repeated_ngrams(make_text(0).encode()) == 7 * 300 - 4


def test_negative_class_risk_is_clamped_at_zero():
    positives = np.array([[1.0]])
    unlabelled = np.array([[-1.0]])
    risk, _ = quality.non_negative_risk(
        np.array([50.0]), positives, unlabelled, prior=0.5
    )
    assert risk == pytest.approx(0, abs=1e-9)
    risks = [
        quality.non_negative_risk(np.array([weight]), positives, unlabelled, 0.5)
        for weight in (0.1, 0.1 + 1e-6)
    ]
    assert (risks[1][0] - risks[0][0]) / 1e-6 == pytest.approx(risks[0][1][0], abs=1e-5)


@pytest.mark.parametrize("records", [[], [(1, None)]], ids=["empty", "one_null_text"])
def test_quality_model_handles_empty_or_null_training_data(spark, records):
    model = quality.fit_model(documents(spark, records), documents(spark, records))
    assert (
        score_texts(spark, model, ["", None]) == pytest.approx([0.5, 0.5])
        and score_texts(spark, model, []) == []
    )
