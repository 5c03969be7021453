"""Test each stage of the corpus pipeline. The injected duplicates and toxic text are synthetic test data."""

import pytest

import corpus_pipeline
from cellreach.llm import queries
from cellreach.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns
from tests.support import records, rows


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return queries.read_table(spark, data_dir, "documents")


def test_stages_drop_expected_injected_documents(spark, data_dir, sample):
    base_text = generate_text(1, 5_000)
    injected = {
        -1: f"{generate_text(2)} you stupid worthless idiot",
        -2: base_text,
        -3: base_text + " ",
        -4: base_text + " ending",
        **{-10 - i: text for i, text in enumerate(EDGE_CASE_TEXTS)},
    }
    extra_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*injected.items(), (-4, injected[-4]), (None, "lost")]
    ]
    docs_df, dropped_ids = (
        add_conflicting_columns(
            sample.union(spark.createDataFrame(extra_rows, sample.schema))
        ),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.exceptAll(docs_df).isEmpty()
        )
        dropped_ids[name] = [
            doc_id
            for (doc_id,) in rows(
                docs_df.exceptAll(result_df).filter("doc_id < 0"), "doc_id"
            )
        ]
        docs_df = result_df
    assert dropped_ids["toxicity"] == [-1]
    assert dropped_ids["exact_dedup"] == [-11, -10, -4, -2]
    assert dropped_ids["simhash_near_dedup"] == [-3]
    assert rows(corpus_pipeline.encode(spark, docs_df, data_dir), "doc_id") == rows(
        docs_df, "doc_id"
    )


def test_end_to_end_run_is_deterministic(spark, data_dir):
    result_df = corpus_pipeline.run(spark, data_dir)
    encoded = records(result_df)
    assert 300 < len(encoded) < 550 and all(row["round_trip"] for row in encoded)
    assert rows(corpus_pipeline.run(spark, data_dir)) == rows(result_df)


def test_empty_inputs(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "token_ids", "round_trip", "n_tokens"]
        and result_df.isEmpty()
    )
