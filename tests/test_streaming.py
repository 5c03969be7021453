"""Tests that streaming results match batch results despite out-of-order data, restarts and a crash before commit."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from cellreach.operators.signals import get_latest_status
from cellreach.operators.worklist import due_cells
from cellreach.plans import streams_sql
from cellreach.plans.inputs import AS_OF, Inputs
from cellreach.scratch import materialize
from cellreach.sources.logs import MAPPERS, Log
from cellreach.sources.tables import InputTables
from cellreach.sources.warehouse import Warehouse
from cellreach.streaming import hotspots, probe_log, responses
from tests import small_world as world
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    rows,
    run_sql,
    count_rows_per_file,
    table,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes each batch to a file and restarts the stream.

    The first batch's checkpoint commit is deleted to simulate a crash, so that batch is replayed.
    """

    def run_batches(table_name: str, start_stream, batches=None) -> None:
        shuffled = random.Random(5).sample(
            world.TABLES[table_name], len(world.TABLES[table_name])
        )
        (tmp_path / f"{table_name}.parquet").mkdir(exist_ok=True)
        for batch_id, batch in enumerate(batches or [shuffled[::2], shuffled[1::2]]):
            pq.write_table(
                make_arrow_table(table_name, batch),
                tmp_path / f"{table_name}.parquet/{batch_id}.parquet",
            )
            restarted_warehouse = Warehouse(spark, warehouse.root, warehouse.name)
            start_stream(
                InputTables(spark, str(tmp_path)).stream(table_name),
                restarted_warehouse,
            ).awaitTermination()
            if batch_id == 0:
                commit_files = list(
                    Path(warehouse.folder("_checkpoints").removeprefix("file:")).glob(
                        "*/commits/*0*"
                    )
                )
                assert commit_files
                for commit_file in commit_files:
                    commit_file.unlink()

    return run_batches


def test_append_writes_each_record_exactly_once(deliver, warehouse, small_dir):
    log = world.MAPPERS_LOG
    deliver("mappers_updates", probe_log.append_to_log, [log[:7], log[7:], []])
    assert_same_rows(
        Log(warehouse, MAPPERS).read().toArrow(),
        run_sql(streams_sql.STREAM_APPEND_LOG, small_dir),
    )


def test_state_and_report_do_not_depend_on_arrival_order(
    spark, deliver, warehouse, small_dir
):
    inputs = Inputs(spark, small_dir)
    geopop_df = materialize(inputs.geopop())
    explorer_log_df = inputs.read("explorer_updates")
    # The newer probe arrives first for one cell and last for another.
    log = world.MAPPERS_LOG
    deliver(
        "mappers_updates",
        lambda *args: probe_log.start_div1_report_stream(
            *args, geopop_df, explorer_log_df
        ),
        [log[2:12], log[:2] + log[12:]],
    )
    for actual_df, reference_sql in (
        (probe_log.latest_state(warehouse).read(), streams_sql.STREAM_LATEST_STATE),
        (
            spark.table(warehouse.qualified(probe_log.LATEST_STATE)),
            streams_sql.STREAM_LATEST_STATE,
        ),
        (
            warehouse.read(probe_log.LIVE_DIV1_REPORT),
            streams_sql.STREAM_COVERAGE_BY_DIV1,
        ),
    ):
        assert_same_rows(actual_df.toArrow(), run_sql(reference_sql, small_dir))


def test_redelivered_pages_are_counted_once(deliver, warehouse, small_dir):
    deliver(
        "hotspot_pages",
        hotspots.count_hotspots,
        [world.HOTSPOT_PAGES[:8], world.HOTSPOT_PAGES],
    )
    assert_same_rows(
        hotspots.hotspot_cells(warehouse).read().toArrow(),
        run_sql(streams_sql.STREAM_HOTSPOT_CELLS, small_dir),
    )


def test_unreadable_page_is_quarantined_once(deliver, warehouse):
    deliver(
        "hotspot_pages",
        hotspots.count_hotspots,
        [world.HOTSPOT_PAGES[:5] * 2, world.HOTSPOT_PAGES],
    )
    assert rows(hotspots.get_unreadable_pages_table(warehouse).read()) == [
        world.HOTSPOT_PAGES[index] for index in (2, 4, 5, 6)
    ]


def test_live_report_updates_across_micro_batches(
    spark, warehouse, small_dir, tmp_path
):
    inputs = Inputs(spark, small_dir)
    log = world.MAPPERS_LOG
    (tmp_path / "mappers_updates.parquet").mkdir()
    for batch_id, batch in enumerate([[log[1], log[3], log[11]], log[:9], log[9:]]):
        pq.write_table(
            make_arrow_table("mappers_updates", batch),
            tmp_path / f"mappers_updates.parquet/{batch_id}.parquet",
        )
    stream_df = InputTables(spark, str(tmp_path)).stream(
        "mappers_updates", files_per_batch=1
    )
    probe_log.start_div1_report_stream(
        stream_df, warehouse, inputs.geopop(), inputs.read("explorer_updates")
    ).awaitTermination()
    expected = run_sql(streams_sql.STREAM_COVERAGE_BY_DIV1, small_dir)
    assert_same_rows(warehouse.read(probe_log.LIVE_DIV1_REPORT).toArrow(), expected)


@pytest.mark.parametrize("job", ["latest_state", "div1_report", "hotspot_cells"])
def test_single_row_batch_writes_one_state_row(spark, deliver, warehouse, job):
    cells = [world.cell_id(index) for index in range(2_000)]
    row_count_snapshots = []
    geopop_df = spark.createDataFrame(zip(cells), "h3_index string").selectExpr(
        "*", "'usa' AS region", "'AL' AS div1_code", "1L AS population"
    )
    probes = [(cell, True, at("02-01")) for cell in cells]
    pages = [
        (
            index,
            at("03-01"),
            None,
            world.make_page_body([world.make_hotspot(cell, cell)]),
        )
        for index, cell in enumerate(cells)
    ]
    table_name, records, start_stream = {
        "latest_state": ("mappers_updates", probes, probe_log.keep_latest_state),
        "hotspot_cells": ("hotspot_pages", pages, hotspots.count_hotspots),
        "div1_report": (
            "mappers_updates",
            probes,
            lambda *args: probe_log.start_div1_report_stream(
                *args, geopop_df, table(spark, "explorer_updates", [])
            ),
        ),
    }[job]
    warehouse_dir = f"{warehouse.root}/{warehouse.name}"
    deliver(
        table_name,
        lambda *args: row_count_snapshots.append(count_rows_per_file(warehouse_dir))
        or start_stream(*args),
        [records[1:], records[:1]],
    )
    assert sum(row_count_snapshots[-1].values()) >= 1_999
    rows_per_new_file = {
        path: count
        for path, count in count_rows_per_file(warehouse_dir).items()
        if path not in row_count_snapshots[-1]
    }
    assert (
        sum(
            count
            for path, count in rows_per_new_file.items()
            if probe_log.LIVE_DIV1_REPORT not in path.parts
        )
        == 1
    )


def test_redelivered_responses_are_counted_once(deliver, warehouse, small_dir):
    deliver(
        "probe_responses",
        responses.watch_health,
        [world.PROBE_RESPONSES[8:], world.PROBE_RESPONSES[:20]],
    )
    assert_same_rows(
        responses.read_health(warehouse).toArrow(),
        run_sql(streams_sql.STREAM_PROBE_HEALTH, small_dir),
    )


def test_survey_service_retains_pending_cells_across_restarts(
    spark, deliver, warehouse, small_dir
):
    due_df = materialize(due_cells(Inputs(spark, small_dir).probe_status(), AS_OF, 3))
    deliver(
        "probe_responses",
        lambda *args: responses.start_mappers_log_stream(*args, due_df),
    )
    log_df = Log(warehouse, MAPPERS).read()
    assert log_df.count() == log_df.distinct().count()
    assert_same_rows(
        get_latest_status(log_df).toArrow(),
        run_sql(streams_sql.SURVEY_SERVICE, small_dir),
    )


def test_late_arriving_hit_appends_corrected_coverage_status(spark, deliver, warehouse):
    cell, resolved_at = world.SILENT, at("03-02")
    misses = [
        (world.child_id(cell, digit), 500, None, resolved_at) for digit in range(7)
    ]
    late_hit = [(world.child_id(cell, 4), 200, world.uplinks(-100), at("03-01"))]
    due_df = spark.createDataFrame([(cell,)], "h3_index string")
    deliver(
        "probe_responses",
        lambda *args: responses.start_mappers_log_stream(*args, due_df),
        [misses, late_hit],
    )
    assert rows(Log(warehouse, MAPPERS).read().drop("update_date")) == [
        (cell, False, resolved_at),
        (cell, True, resolved_at),
    ]
