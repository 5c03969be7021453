"""Test reports on the ``small_world`` dataset against manually calculated values."""

import pytest

from cellreach.functions.numbers import percent
from cellreach.functions.times import parse_timestamp
from cellreach.operators import areas, reports, signals, worklist
from cellreach.plans.inputs import AS_OF, Inputs
from cellreach.scratch import materialize
from tests import small_world as world
from tests.support import at, records, rows


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return Inputs(spark, small_dir)


@pytest.fixture(scope="module")
def geopop(inputs):
    return materialize(inputs.geopop())


@pytest.fixture(scope="module")
def area_cells(inputs, geopop):
    return materialize(signals.area_cells(geopop, inputs.signals()))


@pytest.fixture(scope="module")
def div1_areas(inputs):
    return areas.div1_areas(inputs.read("admin_areas"), inputs.read("countries"))


def test_lake_sea_and_border_cells_are_unassigned(geopop):
    assigned_cells = {cell for (cell,) in rows(geopop, "h3_index")}
    assert {cell for cell, *_ in world.GRID} - assigned_cells == {
        world.IN_LAKE,
        world.AT_SEA,
        world.ON_BORDER,
        world.PENTAGON,
    }


def test_signals_use_latest_observations_and_older_signal_timestamp(inputs):
    signals_by_cell = {cell: tuple(values) for cell, *values in rows(inputs.signals())}
    assert signals_by_cell[world.HOTSPOT_ONLY] == (True, True, False, at("02-27 09:30"))
    assert signals_by_cell[world.LOST_BOTH] == (True, False, False, at("02-26"))
    assert signals_by_cell[world.GAINED] == (True, False, True, at("02-25"))
    assert signals_by_cell[world.TWO_REGIONS] == (
        True,
        False,
        False,
        at("02-23 00:29:59"),
    )
    assert signals_by_cell[world.NEVER_PROBED][:2] == (False, True)


def test_div1_report_counts_only_surveyed_population_and_drops_unnamed_areas(
    area_cells, div1_areas
):
    assert rows(reports.div1_report(area_cells, div1_areas)) == [
        ("canada", "10", "Birch", 0, 500, 0.0, 1),
        ("europe", "UK", "Great Isle", 20, 40, 50.0, 1),
        ("usa", "AK", "Aspen", 1, 16, 6.3, 2),
        ("usa", "AL", "Alder", 400, 600, 66.7, 1),
    ]


def test_div2_report_keeps_orphan_areas_and_ranks_ties_equally(inputs, area_cells):
    boundaries_df = areas.enrich_boundaries(
        inputs.read("admin_areas"), inputs.read("countries")
    )
    assert rows(
        reports.div2_report(area_cells, boundaries_df)
        .filter("region = 'usa'")
        .drop("region")
    ) == [
        (None, "99001", None, None, 7, 7, 100.0, 1),
        ("AK", "02001", "Two Isles", "Aspen", 1, 16, 6.3, 4),
        ("AL", "01001", "Lakeside", "Alder", 100, 300, 33.3, 3),
        ("AL", "01002", "Eastfield", "Alder", 300, 300, 100.0, 1),
    ]


def test_country_report_always_includes_single_country_regions(area_cells, div1_areas):
    assert rows(reports.country_report(area_cells, div1_areas)) == [
        ("UK", "Great Isle", 20, 40, 50.0, 2),
        ("australia", "Australia", None, None, None, 4),
        ("canada", "Canada", None, 520, 0.0, 3),
        ("usa", "USA", 408, 623, 65.5, 1),
    ]


def test_region_stats_sort_ascending_and_count_shared_cells_in_each_region(
    inputs, geopop
):
    stats = records(
        reports.region_stats(signals.region_cells(geopop, inputs.signals()))
    )
    assert [
        (row["region"], row["h3_indices"], row["pop_total"], row["pop_cover"])
        for row in stats
    ] == [
        ("europe", 3, 30, 10),
        ("canada", 2, 520, 0),
        ("usa", 7, 623, 408),
        ("total", 12, 1173, 418),
    ]


def test_expiry_is_inclusive_and_zero_refreshes_all_cells(inputs, geopop):
    status_df = worklist.probe_status(
        geopop.filter("region = 'usa'"), inputs.read("mappers_updates")
    )
    assert rows(worklist.due_cells(status_df, AS_OF, 7), "h3_index", "reason") == [
        (world.NEVER_PROBED, "add"),
        (world.MAINLAND, "refresh"),
        (world.ISLAND, "refresh"),
    ]
    assert worklist.due_cells(status_df, at("01-01"), 0).count() == 8
    with pytest.raises(ValueError, match="time zone"):
        worklist.due_cells(status_df, AS_OF.replace(tzinfo=None), 7)


def test_percentages_round_half_up_at_any_magnitude(spark):
    cases = [
        (1, 16, 6.3),
        (1, 2000, 0.1),
        (10**17 - 1, 2 * 10**18, 5.0),
        (10**15 - 1, 2 * 10**18, 0.0),
        (None, 3, 0.0),
        (1, 0, None),
    ]
    df = spark.createDataFrame(cases, "part long, whole long, expected double")
    assert all(
        actual == expected
        for actual, expected in df.select(
            percent("part", "whole"), "expected"
        ).collect()
    )


def test_parse_timestamp_defaults_to_utc(spark):
    cases = {
        "2024-01-02T03:04:05.5Z": at("01-02 03:04:05.5"),
        "2024-01-02T03:04:05-0130": at("01-02 04:34:05"),
        "2024-01-02T03:04+02:00": at("01-02 01:04"),
        "2024-01-02 03:04:05": at("01-02 03:04:05"),
        "2024-01-02": at("01-02"),
    } | dict.fromkeys(["2024-02-30T00:00:00Z", "2024", "03:04:05", "now", ""])
    df = spark.createDataFrame(zip(cases), "text string")
    assert (
        dict(rows(df.select("text", parse_timestamp(df.text).alias("instant"))))
        == cases
    )
