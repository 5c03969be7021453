"""Test that operators that split large groups match naive implementations and that query plans stay scalable."""

import itertools
import random
import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, desc

from cellreach.functions import wkt
from cellreach.operators import grid, history, ranking, worklist
from cellreach.operators.spatial_join import join_within
from cellreach.plans.catalogue import all_queries
from cellreach.plans.reports import coverage_by_div2
from cellreach.plans.reports_sql import COVERAGE_BY_DIV2
from cellreach.sources.hotspot_pages import parse_deduplicated_pages
from tests.small_world import make_page_body
from tests.support import assert_same_rows, at, rows, run_sql, table


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_and_group_sums_are_correct_with_salting(spark):
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 'large', string(id % 500)) AS key", "id", "id % 41 AS value"
    )
    top_df = ranking.top_n_per_group(
        df, ["key"], [desc("value"), "id"], 3, "id", whole=col("value")
    )
    expected = []
    for key, group in itertools.groupby(rows(df), lambda row: row[0]):
        ranked = sorted(group, key=lambda row: (-row[2], row[1]))
        expected += [
            (key, rank, row[1], sum(row[2] for row in ranked))
            for rank, row in enumerate(ranked[:3], 1)
        ]
    assert rows(top_df, "key", "place", "id", "whole") == expected


@pytest.fixture
def as_on_a_cluster(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_queue_positions_are_contiguous_across_partitions(as_on_a_cluster):
    queue_sizes = {"a": 61, "b": 1, "c": 30, "d": 1000}
    due_cells = [
        (region, f"{n:04}", None if n % 2 else at("02-01"))
        for region, size in queue_sizes.items()
        for n in range(size)
    ]
    queued_rows = rows(
        worklist.assign_batches(
            as_on_a_cluster.createDataFrame(
                due_cells, "region string, h3_index string, last_seen timestamp"
            ),
            30,
        ),
    )
    batch_sizes = {"a": [21, 20, 20], "b": [1], "c": [30], "d": [30] * 14 + [29] * 20}
    for region, expected in batch_sizes.items():
        sorted_rows = sorted(
            (row for row in queued_rows if row[0] == region),
            key=lambda row: (row[2] is not None, row[1]),
        )
        assert [row[3] for row in sorted_rows] == list(
            range(1, queue_sizes[region] + 1)
        )
        assert [row[4] for row in sorted_rows] == [
            batch_no for batch_no, size in enumerate(expected, 1) for _ in range(size)
        ]


def test_div2_report_runs_without_broadcast_joins(as_on_a_cluster, small_dir):
    report_df = coverage_by_div2(as_on_a_cluster, small_dir)
    assert_same_rows(report_df.toArrow(), run_sql(COVERAGE_BY_DIV2, small_dir))
    assert "Broadcast" not in get_executed_plan(report_df)


@pytest.mark.parametrize("slice_seconds", [1, 20, 10**6])
def test_status_periods_are_independent_of_time_bucket_size(spark, slice_seconds):
    rng = random.Random(2)
    probes = [
        (cell, rng.random() < 0.7, at("02-01") + timedelta(seconds=3 * n))
        for cell in "ab"
        for n in range(300)
    ]
    expected = []
    for cell, cell_probes in itertools.groupby(probes, lambda probe: probe[0]):
        runs = [
            list(run)
            for _, run in itertools.groupby(cell_probes, lambda probe: probe[1])
        ]
        end_times = [run[0][2] for run in runs[1:]] + [None]
        expected += [
            (cell, run[0][2], end_time, run[0][1], len(run))
            for run, end_time in zip(runs, end_times)
        ]
    assert (
        rows(
            history.build_status_periods(
                table(spark, "mappers_updates", probes), 1, slice_seconds
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "name",
    """coverage_by_div1 coverage_by_country region_stats coverage_history strict_coverage survey_worklist
    hotspots_within_areas polyfill_boundaries index_cells cell_centers scan_geojson covered_with_freshness""".split(),
)
def test_core_plans_have_only_equi_joins_and_no_python_udfs(spark, small_dir, name):
    plan = get_executed_plan(all_queries()[name](spark, small_dir))
    assert not re.search("NestedLoop|Cartesian|Python|InArrow|InPandas", plan)
    assert not re.search(
        r"Filter .*(from_json|split\()", plan
    ), "a filter repeats a costly expression"


def test_grid_codegen_stays_below_jit_method_size_limit(spark):
    ids_df = spark.range(1).selectExpr(
        "id AS cell", "string(id) AS h3_index", "double(id) AS x", "double(id) AS y"
    )
    for df in (
        grid.adjacent_cells(ids_df),
        grid.cell_centers(ids_df),
        grid.index_points(ids_df.drop("h3_index"), "x", "y"),
    ):
        generated_code = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "codegen"
        )
        assert (
            0
            < max(map(int, re.findall(r"maxMethodCodeSize:(-?\d+)", generated_code)))
            < 8_000
        )


def test_probes_are_partially_aggregated_before_shuffle(spark, small_dir):
    pre_shuffle_plans = {
        name: get_executed_plan(all_queries()[name](spark, small_dir)).split(
            "Exchange hashpartitioning"
        )[1]
        for name in ("most_recent_mappers", "merge_signals")
    }
    assert re.search(
        r"WindowGroupLimit .* Partial", pre_shuffle_plans["most_recent_mappers"]
    )
    assert (
        "partial_max" in pre_shuffle_plans["merge_signals"]
        and "SortAggregate" not in pre_shuffle_plans["merge_signals"]
    )


def test_spatial_join_splits_skewed_tile_across_tasks(as_on_a_cluster):
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        as_on_a_cluster.conf.set(f"spark.sql.adaptive.{setting}", "20k")
    as_on_a_cluster.conf.set("spark.sql.shuffle.partitions", 40)
    points_df = as_on_a_cluster.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 1, id % 41) + rand(1) / 4 AS lon",
        "IF(id % 3 = 0, 1, id % 37) + rand(2) / 4 AS lat",
    )
    wkt_df = as_on_a_cluster.range(1).selectExpr(
        "id", "'POLYGON ((-1 -1, 50 -1, 50 50, -1 50, -1 -1))' AS text"
    )
    joined_df = join_within(
        points_df, wkt_df.select("id", wkt.parse("text").alias("geometry")), ["id"]
    )
    assert len(joined_df.toArrow()) == 60_000
    assert "skew=true" in get_executed_plan(joined_df)
