"""Test exact deduplication against reference SQL, plus index splits, collisions, incremental batches and failures."""

import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from cellreach.llm import exact, queries
from cellreach.llm.queries_sql import EXACT_DUPLICATES
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, run_sql
from tests.support import assert_same_rows, rows

DUPLICATE_DOCS = [
    (doc_id, generate_text(doc_id % 150 if doc_id % 3 else 0, 8) + " " * (doc_id % 4))
    for doc_id in range(400)
]


def assert_matches_reference_sql(result_df, docs_df) -> None:
    assert_same_rows(
        result_df.drop("text_hash").toArrow(),
        run_sql(EXACT_DUPLICATES, docs_df.toArrow().select([0, 1])),
    )


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    expected = run_sql(EXACT_DUPLICATES, pq.read_table(f"{data_dir}/documents.parquet"))
    assert_same_rows(queries.exact_duplicates(spark, data_dir).toArrow(), expected)


def test_keeps_longest_raw_text_and_breaks_ties_by_lowest_id(spark):
    docs_df = documents(
        spark, [(1, "éb"), (3, "é\tb"), (2, " éb"), (4, "Éb"), (5, "é\u00a0b")]
    )
    actual = rows(exact.exact_duplicates(docs_df).drop("text_hash"))
    assert [row[:4] for row in actual] == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]
    assert actual[0][4] == hashlib.sha256("éb".encode()).hexdigest()


@pytest.mark.parametrize(
    "records", [[], list(enumerate(EDGE_CASE_TEXTS * 2))], ids=["empty", "odd"]
)
def test_edge_case_texts_and_empty_input(spark, records):
    docs_df = documents(spark, records)
    assert_matches_reference_sql(exact.exact_duplicates(docs_df), docs_df)


def test_deduplicates_identical_rows_and_rows_with_null_ids(spark):
    docs_df = documents(
        spark,
        [(5, "a"), (5, "a"), (None, "a"), (None, "b"), (5, "c"), (6, None), (7, "")],
    )
    assert rows(
        exact.exact_duplicates(docs_df).filter("group_size = 3"), "keep_id", "kept"
    ) == [(5, False), (5, False), (5, True)]
    deduped_df = exact.drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "text") == [
        (None, "b"),
        (5, "a"),
        (5, "c"),
        (6, None),
    ]


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    docs_df = documents(spark, DUPLICATE_DOCS)
    index = exact.TextIndex(
        spark, str(tmp_path), bucket_bytes=500, hash_key=lambda key: len(key) % 2 << 63
    )
    assert_matches_reference_sql(index.insert(docs_df, "all"), docs_df)


def test_incremental_inserts_split_oversized_buckets(spark, tmp_path):
    def open_index():
        return exact.TextIndex(spark, str(tmp_path), bucket_bytes=800)

    open_index().insert(documents(spark, DUPLICATE_DOCS[:30]), "first")
    assert {bucket.depth for bucket in open_index().buckets()} == {3}
    second_df = open_index().insert(documents(spark, DUPLICATE_DOCS[30:]), "second")
    buckets = open_index().buckets()
    assert (
        len({bucket.depth for bucket in buckets}) > 1
        and sum(2.0**-bucket.depth for bucket in buckets) == 1
    )
    expected = run_sql(
        f"FROM ({EXACT_DUPLICATES}) WHERE doc_id >= 30",
        documents(spark, DUPLICATE_DOCS).toArrow().select([0, 1]),
    )
    assert_same_rows(second_df.drop("text_hash").toArrow(), expected)

    assert rows(
        open_index().insert(documents(spark, DUPLICATE_DOCS[30:]), "second")
    ) == rows(second_df)
    third_df = open_index().insert(
        documents(spark, [(999, DUPLICATE_DOCS[1][1])]), "third"
    )
    assert rows(third_df, "keep_id", "group_size") == [(151, 4)]
    assert len(set(buckets) - set(open_index().buckets())) == 1


def test_failed_batch_leaves_index_unchanged(spark, tmp_path):
    index = exact.TextIndex(spark, str(tmp_path))
    docs_df = documents(spark, [(1, "a")])
    index.insert(docs_df, "first")
    with pytest.raises(Exception, match="made-up failure"):
        index.insert(
            docs_df.withColumn("text", raise_error("made-up failure").cast("string")),
            "second",
        )
    assert rows(
        index.insert(documents(spark, [(2, "a")]), "second"), "keep_id", "group_size"
    ) == [(1, 2)]
