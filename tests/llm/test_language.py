"""Test language identification against a string-based n-gram reference and on held-out documents."""

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from cellreach.llm import language, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import read_table, records, rows

SYLLABLES = {"aa": "ba ko mi tur en", "bb": "zé qui ôn ba ill", "cc": "жи ло ват ень"}
TRAINING_EXAMPLES = [
    (lang, generate_text(seed, 80, syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(5)
]


def fit(spark, examples, profile_size=50):
    return language.fit_profiles(
        add_conflicting_columns(
            spark.createDataFrame(examples, "lang string, text string")
        ),
        profile_size,
    )


def predict(spark, profiles, texts) -> list[tuple]:
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", profiles.predict("text").alias("guess")
    )
    return [row[1:] for row in rows(predictions_df.select("doc_id", "guess.*"))]


def build_reference_profile(texts, profile_size: int = 50) -> dict[str, int]:
    counts = Counter()
    for word, frequency in Counter(
        re.findall(r"[^\W\d_]+", " ".join(texts).lower())
    ).items():
        for length in (1, 2, 3):
            for start in range(len(word) + 3 - length):
                counts[f" {word} "[start : start + length]] += frequency
    ranked = sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ranked[:profile_size])}


def test_profile_distances_match_reference(spark):
    lang_profiles = {
        lang: build_reference_profile(
            text for label, text in TRAINING_EXAMPLES if label == lang
        )
        for lang in SYLLABLES
    }
    texts = [
        generate_text(9, num_words, syllables)
        for syllables in SYLLABLES.values()
        for num_words in (1, 30)
    ]
    texts += [
        "日本語",
        "BA-KO, 7mi",
        f"{generate_text(1, 50, SYLLABLES['aa'])} {generate_text(2, 70_000, SYLLABLES['bb'])}",
    ]
    expected = []
    for doc_profile in (build_reference_profile([text]) for text in texts):
        distance, lang = min(
            (
                sum(
                    abs(ranks[ngram] - rank) if ngram in ranks else 50
                    for ngram, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in lang_profiles.items()
        )
        expected.append((lang, pytest.approx(1 - distance / (50 * len(doc_profile)))))
    assert (
        predict(
            spark,
            fit(
                spark,
                [*TRAINING_EXAMPLES, (None, "ignored"), ("dd", None), ("ee", "123")],
            ),
            texts,
        )
        == expected
    )
    assert expected[-1][0] == "bb" and expected[-3] == ("aa", 0)


def test_texts_without_letters_are_undetermined(spark):
    predictions = predict(
        spark, fit(spark, TRAINING_EXAMPLES * 2), ["12 + 3 \u0301😀", *EDGE_CASE_TEXTS]
    )
    assert predictions[:4] == [("und", 0.0)] * 4
    assert all(lang in SYLLABLES and 0 <= score <= 1 for lang, score in predictions[4:])


def test_empty_inputs(spark):
    empty_profiles = fit(spark, [])
    assert (
        predict(spark, empty_profiles, ["word"]) == [("und", 0.0)]
        and predict(spark, empty_profiles, []) == []
    )


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table(data_dir, "documents")
    }
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    masked_lang = when(col("doc_id").isin(held_out_ids), "hidden").otherwise(
        col("lang")
    )
    docs_df = queries.read_table(spark, data_dir, "documents")
    docs_df.withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = [
        row
        for row in records(queries.language_id(spark, str(tmp_path)))
        if row["held_out"]
    ]
    assert sorted(row["doc_id"] for row in predictions) == sorted(held_out_ids)
    assert sum(
        row["lang_pred"] == true_labels[row["doc_id"]] for row in predictions
    ) > 0.97 * len(predictions)
