"""Test survey cycles against hand-computed results and a daily replay of the sample responses."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from cellreach.jobs import cycles
from cellreach.plans.assignment_sql import BUILD_GEOPOP
from cellreach.plans.streams_sql import STREAM_LATEST_STATE
from cellreach.plans.survey import survey_cycles
from cellreach.plans.survey_sql import SCAN_PROBE_RESPONSES
from cellreach.sources.logs import MAPPERS, Log
from cellreach.sources.merged import MergeOnReadTable
from tests import small_world as world
from tests.support import at, rows, run_sql, table

FADING, UNFINISHED = world.GAINED, world.SILENT


def hit(cell: str, fetched_at: str) -> list[tuple]:
    return [(world.child_id(cell, 3), 200, world.uplinks(-90), at(fetched_at))]


def misses(cell: str, digits: range, fetched_at: str) -> list[tuple]:
    return [
        (world.child_id(cell, digit), 500, None, at(fetched_at)) for digit in digits
    ]


def test_coverage_is_lost_only_after_expiry_and_failed_cycles_resume(
    spark, warehouse, monkeypatch
):
    cells_df = spark.createDataFrame(
        [("usa", FADING), ("canada", FADING), ("usa", UNFINISHED)],
        ["region", "h3_index"],
    )
    responses = (
        hit(FADING, "03-01")
        + misses(FADING, range(7), "03-03 23:00")
        + misses(FADING, range(7), "03-04 08:00")
    )
    responses += misses(UNFINISHED, range(4), "03-01") + misses(
        UNFINISHED, range(4, 7), "03-03"
    )
    responses_df = table(spark, "probe_responses", responses * 2)

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Log, "append_once")
        cycles.run_cycles(warehouse, cells_df, responses_df)
    gain_row = (at("03-01"), FADING, "add", None, True, at("03-01"))
    assert rows(
        cycles.run_cycles(warehouse, cells_df, responses_df, before=date(2024, 3, 4))
    ) == [gain_row]
    loss_row = (at("03-04"), FADING, "refresh", True, False, at("03-04 08:00"))
    for _ in range(2):
        assert rows(cycles.run_cycles(warehouse, cells_df, responses_df)) == [
            gain_row,
            loss_row,
        ]
        assert rows(Log(warehouse, MAPPERS).read(), "update_time") == [
            gain_row[-1:],
            loss_row[-1:],
        ]
    counts_df = (
        MergeOnReadTable(warehouse, cycles.CYCLE_COUNTS).read().filter("region = 'usa'")
    )
    assert [row[2:] for row in rows(counts_df)] == [
        (0, 1, 0, 1),
        (1, 0, 0, 1),
        (0, 0, 1, 1),
    ]


def test_cycles_match_daily_replay_of_sample_responses(spark, data_dir):
    region_cells = set(run_sql(BUILD_GEOPOP, data_dir)["h3_index"].to_pylist())
    latest_state = {
        cell: tuple(state)
        for cell, *state in map(
            dict.values, run_sql(STREAM_LATEST_STATE, data_dir).to_pylist()
        )
    }
    grouped_responses = defaultdict(list)
    for row in run_sql(SCAN_PROBE_RESPONSES, data_dir).to_pylist():
        if row["h3_index"] in region_cells and row["outcome"] != "unresolved":
            grouped_responses[at(f"{row['fetched_at']:%m-%d}"), row["h3_index"]].append(
                row
            )
    expected = []
    for (cycle_start, cell), responses in sorted(grouped_responses.items()):
        (was_covered, probed_at), has_hit = latest_state.get(cell, (None, None)), any(
            row["outcome"] == "hit" for row in responses
        )
        is_due = probed_at is None or probed_at <= cycle_start - timedelta(days=3)
        if is_due and (has_hit or len({row["child_index"] for row in responses}) == 7):
            latest_state[cell] = has_hit, max(row["fetched_at"] for row in responses)
            expected.append(
                (
                    cycle_start,
                    cell,
                    "refresh" if probed_at else "add",
                    was_covered,
                    *latest_state[cell],
                )
            )
    assert (
        len({row[0] for row in expected}) > 1
        and rows(survey_cycles(spark, data_dir)) == expected
    )
