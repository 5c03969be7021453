"""Test line deduplication against reference SQL and handwritten cases, plus maintenance of the index's sorted runs."""

import pyarrow.parquet as pq
import pytest

from cellreach.llm import lines, queries
from cellreach.llm.queries_sql import LINE_DEDUP
from tests.llm.corpus import documents, run_sql, uses_python_udf
from tests.support import assert_same_rows, rows


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    result_df = queries.line_dedup(spark, data_dir)
    assert not uses_python_udf(result_df)
    assert_same_rows(
        result_df.toArrow(),
        run_sql(LINE_DEDUP, pq.read_table(f"{data_dir}/documents.parquet")),
    )


@pytest.mark.parametrize("batches", [1, 5])
def test_keeps_duplicate_lines_only_in_first_document(spark, batches):
    first_text = "Ten chars!\nnine char\nTen chars!\nÉcole du soir"
    records = [
        (1, first_text),
        (1, first_text),
        (2, " \tTEN CHARS!\r\nnine char\n\nécole du soir\nten chars!\n"),
        (3, "ten chars!"),
        (4, None),
        (5, ""),
        (6, "\u00a0ten chars!"),
        (None, "own long line\nécole DU soir"),
    ]
    assert rows(
        lines.drop_repeated_lines(documents(spark, records), batches=batches)
    ) == [
        (None, "own long line", 2, 1),
        (1, first_text, 4, 0),
        (1, first_text, 4, 0),
        (2, "nine char\n\nécole du soir\n", 6, 2),
        (3, "", 1, 1),
        (4, "", 1, 0),
        (5, "", 1, 0),
        (6, "\u00a0ten chars!", 1, 0),
    ]


def test_very_long_texts(spark):
    def make_numbered_lines(numbers):
        return "\n".join(f"line number {number}" for number in numbers)

    docs_df = documents(
        spark,
        [
            (1, make_numbered_lines(range(0, 100_000, 2))),
            (2, make_numbered_lines(range(100_000))),
        ],
    )
    assert rows(lines.drop_repeated_lines(docs_df, batches=2))[1] == (
        2,
        make_numbered_lines(range(1, 100_000, 2)),
        100_000,
        50_000,
    )


def test_empty_input(spark):
    assert rows(lines.drop_repeated_lines(documents(spark, []))) == []


def test_runs_are_compacted_by_level_and_batch_replay_is_idempotent(spark, tmp_path):
    def add_batch(day: int):
        index = lines.LineIndex(spark, str(tmp_path), fanout=2)
        text = "\n".join(f"line number {line}" for line in range(day + 1))
        assert rows(
            index.add(documents(spark, [(-day, text)]), f"day {day}"), "text"
        ) == [(text[-13:],)]
        return index

    assert [[run.level for run in add_batch(day).runs] for day in range(5)] == [
        [0],
        [0, 0],
        [1, 0],
        [1, 0, 0],
        [2, 0],
    ]
    index = add_batch(1)
    assert [index.read(run.folder).count() for run in index.runs] == [4, 1]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_runs_are_sorted_and_merge_without_shuffle(spark, tmp_path):
    index = lines.LineIndex(spark, str(tmp_path))
    index.add(
        documents(spark, [(number, f"line number {number}") for number in range(200)]),
        "all",
    )
    (run,) = index.runs
    for path in (tmp_path / run.folder).glob("*.parquet"):
        hashes = pq.read_table(path)["hash"].to_pylist()
        assert hashes == sorted(hashes)
    joined_df = index.read(run.folder).join(
        index.read(run.folder).hint("merge"), "hash", "left_anti"
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
