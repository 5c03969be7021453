"""Tests for the built-in queries on the small_world dataset, with expected results derived by hand from their specs."""

import math
from datetime import date

from pytest import approx

from cellreach.plans import (
    assignment,
    gaps,
    history,
    hotspots,
    ingest,
    reports,
    shapes,
    state,
    streams,
    survey,
)
from tests import small_world as world
from tests.small_world import (
    AT_SEA,
    GAINED,
    HOTSPOT_ONLY,
    IN_LAKE,
    ISLAND,
    LOST_BOTH,
    MAINLAND,
    NEVER_PROBED,
    NEIGHBOUR_CELL,
    OFF_GRID,
    ON_BORDER,
    ORPHAN,
    PENTAGON,
    SILENT,
    TWO_AREAS,
    TWO_REGIONS,
    UNCOUNTED,
)
from tests.support import at, rows, write_tables

INVALID_CELL = "8808000003fffff"


def test_county_ingest_strips_commas_and_truncates_last_field(spark, small_dir):
    assert rows(ingest.ingest_county_table(spark, small_dir)) == [
        (1, 3, "Lake Sidé", "US.AL.LS", "01001", 1234, None, None, "A&B" + "x" * 96),
        (1, 6, "Eastfield", "US.AL.EF", "01002", None, 10, 26, ""),
        (1, 7, "Eastfield", "US.AL.EG", "01002", 12, 10, 26, "Peña"),
    ]


def test_county_code_mapping_uses_last_record_and_sums_cell_population(
    spark, small_dir
):
    assert rows(assignment.translate_county_codes(spark, small_dir)) == [
        ("01001", "US.AL.LS", 1234, 300),
        ("01002", "US.AL.EG", 12, 700),
        ("02001", None, None, 16),
        ("99001", None, None, 7),
    ]


def test_explode_parts_preserves_source_order_and_coordinates(spark, small_dir):
    assert rows(shapes.explode_parts(spark, small_dir))[1:] == [
        (
            7,
            0,
            [[[12_000_000, 0], [12_003_000, 0], [12_000_000, 3_000]], [[1, 1]]],
            1,
            4,
            True,
        ),
        (7, 1, [[[5, 5], [6, 6]]], 0, 2, False),
        (8, 0, [[[0, 0], [2, 2], [2, 0], [0, 2], [0, 0]]], 0, 5, True),
    ]


def test_wkt_output_rounds_half_away_from_zero_without_negative_zero(spark, small_dir):
    small_wkt, multipart_wkt, single_part_wkt = (
        text for _, text in rows(shapes.geometry_to_wkt(spark, small_dir))
    )
    assert (
        small_wkt
        == "POLYGON ((0.000000 0.000001, 0.050000 -0.010000, 0.050000 0.050001))"
    )
    assert multipart_wkt.startswith("MULTIPOLYGON (((12000000.000000 0.000000, ")
    assert multipart_wkt.endswith(
        " 3000.000000), (1.000000 1.000000)), ((5.000000 5.000000, 6.000000 6.000000)))"
    )
    assert (
        single_part_wkt.replace(".000000", "") == "POLYGON ((0 0, 2 2, 2 0, 0 2, 0 0))"
    )


def test_world_geopop_has_one_row_per_cell_and_containing_area(spark, small_dir):
    shared_cells = [GAINED, NEVER_PROBED, MAINLAND]
    expected = {
        (1, None): [
            HOTSPOT_ONLY,
            LOST_BOTH,
            IN_LAKE,
            ON_BORDER,
            SILENT,
            NEIGHBOUR_CELL,
            *shared_cells,
        ],
        (2, "Part"): [ISLAND, AT_SEA, TWO_AREAS, *shared_cells],
        (3, None): [UNCOUNTED],
    }
    assert rows(
        assignment.build_world_geopop(spark, small_dir), "uid", "name_2", "h3_index"
    ) == [(*area, cell) for area, cells in expected.items() for cell in sorted(cells)]


def test_assignment_audit_distinguishes_holes_outside_cells_and_overlaps(
    spark, small_dir
):
    assert rows(assignment.audit_cell_assignment(spark, small_dir)) == [
        (PENTAGON, "outside", 0, 5),
        (IN_LAKE, "hole", 0, 50),
        (ON_BORDER, "outside", 0, 70),
        (AT_SEA, "outside", 0, 80),
        (TWO_AREAS, "overlap", 2, 10),
        (TWO_REGIONS, "cross_region", 2, 20),
    ]


def test_boundary_versions_are_compared_per_distinct_cell(spark, small_dir):
    assert rows(assignment.compare_boundary_versions(spark, small_dir)) == [
        (None, None, None, 1, 5, 5 / 205),
        (None, None, "AAA", 3, 200, 200 / 205),
        ("canada", None, None, 1, 20, 1.0),
        ("canada", "10", "AAA", 1, 500, 1.0),
        ("europe", "UK", None, 1, 20, 2 / 3),
        ("europe", "UK", "AAA", 1, 10, 1 / 3),
        ("europe", "XX", "BBB", 1, 0, None),
        ("usa", None, None, 1, 7, 1.0),
        ("usa", "AK", "AAA", 2, 16, 1.0),
        ("usa", "AL", "AAA", 5, 1000, 1.0),
    ]


def test_hotspot_scan_returns_one_row_per_entry_in_readable_pages(spark, small_dir):
    assert rows(
        hotspots.scan_hotspot_pages(spark, small_dir).drop("crawl_time", "lat")
    ) == [
        (1, 0, "a", 4.0, SILENT, True, None),
        (1, 1, "b", None, "", True, None),
        (1, 2, "c", None, None, True, None),
        (3, 0, None, None, None, None, None),
        (3, 1, None, None, None, None, None),
        (3, 2, None, None, AT_SEA, True, None),
        (3, 3, "d", None, None, None, None),
        (7, 0, "a", 6.0, GAINED, False, None),
        (7, 1, "e", 4.0, GAINED, False, None),
        (8, 0, "a", 4.0, SILENT, True, None),
        (8, 1, "f", 23.0, TWO_AREAS, True, None),
        (9, 0, "g", None, None, None, at("01-02 03:04:05")),
        (10, 0, "h", None, None, None, at("01-02 01:04:05.5")),
        (11, 0, "i", None, None, None, None),
    ]


def test_duplicate_hotspot_is_counted_in_its_first_listed_cell(spark, small_dir):
    assert rows(hotspots.superfluous_hotspots(spark, small_dir)) == [
        ("europe", "UKA1", 1, 1, 0, TWO_AREAS, 1),
        ("europe", "UKA2", 1, 1, 0, TWO_AREAS, 1),
        ("usa", "01002", 2, 1, 1, GAINED, 2),
    ]


def test_uplink_quality_uses_latest_valid_response_per_child_cell(spark, small_dir):
    assert rows(survey.uplink_quality_by_cell(spark, small_dir)) == [
        (GAINED, 1, 1, 1, -110, -110.0, at("01-31 03:00")),
        (NEVER_PROBED, 1, 1, 3, -115, -117.5, at("02-20")),
    ]


def test_freshness_uses_oldest_current_row_regardless_of_coverage(spark, small_dir):
    explorer_cells = sorted(
        [HOTSPOT_ONLY, IN_LAKE, OFF_GRID, GAINED.upper(), NEVER_PROBED]
    )
    mappers_cells = sorted(
        [GAINED, MAINLAND, TWO_AREAS, ORPHAN, UNCOUNTED, OFF_GRID, INVALID_CELL, ""]
    )
    assert rows(state.covered_with_freshness(spark, small_dir)) == [
        *(("explorer", cell, at("02-27 09:00")) for cell in explorer_cells),
        *(("mappers", cell, at("02-01")) for cell in mappers_cells),
    ]


def test_log_validation_reports_first_failed_check_per_entry(spark, small_dir):
    assert rows(
        state.validate_coverage_logs(spark, small_dir),
        "log_name",
        "reason",
        "h3_index",
        "copies",
    ) == [
        ("explorer_updates", "bad_id", GAINED.upper(), 1),
        ("explorer_updates", "off_grid", OFF_GRID, 1),
        ("explorer_updates", "repeated", NEVER_PROBED, 2),
        ("mappers_updates", "bad_id", INVALID_CELL, 1),
        ("mappers_updates", "conflict", GAINED, 1),
        ("mappers_updates", "conflict", GAINED, 1),
        ("mappers_updates", "missing_id", None, 1),
        ("mappers_updates", "missing_id", "", 1),
        ("mappers_updates", "null_flag", TWO_REGIONS, 1),
        ("mappers_updates", "off_grid", OFF_GRID, 1),
        ("mappers_updates", "repeated", MAINLAND, 2),
    ]


def test_states_and_provinces_rank_together_and_contiguous_report_excludes_alaska(
    spark, small_dir
):
    assert rows(reports.coverage_usa_canada(spark, small_dir)) == [
        ("canada", "10", "Birch", 0.0, 3),
        ("usa", "AK", "Aspen", 6.3, 2),
        ("usa", "AL", "Alder", 66.7, 1),
    ]
    assert rows(reports.contiguous_states_coverage(spark, small_dir)) == [
        ("AL", 400, 600, 66.7),
        ("total", 400, 600, 66.7),
    ]


def test_worldwide_reports_count_hotspots_in_unprobed_cells(spark, small_dir):
    assert rows(reports.world_coverage_by_country(spark, small_dir)) == [
        ("AAA", "West Land", 1726, 1126, 861, 49.9),
        ("BBB", "Eastland", 0, 0, 0, None),
    ]
    parent_rows = rows(reports.coverage_by_parent_cell(spark, small_dir))
    assert parent_rows[:2] == [
        ("830800fffffffff", 3, 1, 5, 0, 0),
        ("832800fffffffff", 3, 15, 1753, 1153, 868),
    ]
    assert ("872800001ffffff", 7, 2, 100, 100, 100) in parent_rows


def test_land_area_scales_with_cosine_of_latitude(spark, small_dir):
    def compute_area_km2(*latitudes: float) -> float:
        return sum(
            12 / 256 * 111.32**2 * math.cos(math.radians(latitude))
            for latitude in latitudes
        )

    covered_km2 = compute_area_km2(3, 1)
    total_km2 = compute_area_km2(3, 1, 3, 3.25)
    actual = {
        row[:2]: row[2:]
        for row in rows(reports.coverage_by_land_area(spark, small_dir))
    }
    assert actual["usa", "AL"] == approx(
        (covered_km2, total_km2, 100 * covered_km2 / total_km2)
    )
    assert (
        actual["europe", "UK"]
        == approx((compute_area_km2(1), compute_area_km2(1, 1), 50))
        and len(actual) == 7
    )


def test_signals_are_compared_per_region(spark, small_dir):
    assert rows(reports.signal_agreement(spark, small_dir)) == [
        ("canada", "neither", 2, 520, 1.0),
        ("europe", "mappers_only", 2, 10, 1 / 3),
        ("europe", "neither", 1, 20, 2 / 3),
        ("usa", "explorer_only", 1, 100, 100 / 1023),
        ("usa", "mappers_only", 3, 308, 308 / 1023),
        ("usa", "neither", 3, 215, 215 / 1023),
        ("usa", "unsurveyed_hotspot", 1, 400, 400 / 1023),
    ]


def test_strict_coverage_thresholds_are_inclusive(spark, small_dir):
    assert rows(reports.strict_coverage(spark, small_dir)) == [
        ("canada", 500, 500, 500),
        ("usa", 701, 700, 300),
    ]


def test_coverage_history_forward_fills_days_without_updates(spark, small_dir):
    coverage_by_day = {
        row[1]: row[2:]
        for row in rows(
            history.coverage_history(spark, small_dir).filter("region = 'usa'")
        )
    }
    expected = {
        (1, 30): (1, 200, 200, 100.0),
        (1, 31): (2, 200, 500, 40.0),
        (2, 21): (2, 200, 500, 40.0),
        (2, 23): (4, 201, 516, 39.0),
        (2, 25): (6, 508, 523, 97.1),
        (2, 27): (6, 308, 523, 58.9),
        (2, 29): (7, 408, 623, 65.5),
    }
    assert (
        len(coverage_by_day) == 31
        and {day: coverage_by_day[date(2024, *day)] for day in expected} == expected
    )


def test_forecast_uses_least_squares_and_clamps_to_percentage_range(spark, small_dir):
    actual = {
        row[:2]: row[2:]
        for row in rows(history.forecast_coverage_growth(spark, small_dir))
    }
    assert actual["canada", "10"] == (28, 0, 0) and actual["usa", None] == (6, 0, 100)
    assert actual["usa", "AK"] == approx((8, -3.5 * 93.75 / 42, 0))
    assert (
        actual["europe", "UK"] == approx((20, -50 * 45.5 / 665, 0))
        and ("europe", "XX") not in actual
    )


def test_coverage_change_only_compares_cells_probed_before_start_date(spark, small_dir):
    assert rows(history.coverage_change_by_div2(spark, small_dir)) == [
        ("usa", "01001", 200, 200, 0, 0, 200),
        ("usa", "01002", 300, 0, 300, 300, 0),
    ]


def test_loads_within_an_hour_are_grouped_into_one_snapshot(spark, small_dir):
    assert rows(history.snapshot_churn(spark, small_dir)) == [
        (at("01-31 10:00"), 2, 2, 0, 2, 300, 300, 0),
        (at("02-05 08:00"), 0, 0, 2, 0, 0, 0, 300),
        (at("02-27 08:00"), 1, 1, 0, 1, 15, 15, 0),
        (at("02-27 09:00"), 5, 5, 1, 4, 550, 550, 15),
    ]


def test_gap_of_exactly_900_seconds_starts_new_survey_run(spark, small_dir):
    runs = rows(history.survey_runs(spark, small_dir))
    assert [probe_count for _, _, _, probe_count, *_ in runs] == [
        1,
        2,
        1,
        1,
        2,
        1,
        6,
        1,
        1,
        1,
    ]
    assert runs[1][-1] == approx(2_000_000)
    assert runs[4:6] == [
        (5, at("02-23"), at("02-23 00:14:59"), 2, 2, 2 / 899),
        (6, at("02-23 00:29:59"), at("02-23 00:29:59"), 1, 1, None),
    ]


def test_responses_are_counted_by_hour_and_outcome(spark, small_dir):
    assert rows(streams.stream_probe_health(spark, small_dir)) == [
        (at(hour), sum(counts), *counts, sum(counts) / 3600)
        for hour, counts in {
            "03-01 00:00": (1, 0, 1, 0),
            "03-01 01:00": (0, 6, 0, 0),
            "03-01 02:00": (0, 6, 0, 3),
            "03-01 03:00": (2, 0, 0, 0),
            "03-01 04:00": (0, 1, 0, 0),
            "03-01 05:00": (3, 6, 0, 0),
            "03-02 01:00": (0, 1, 0, 0),
        }.items()
    ]


def test_only_on_grid_hotspots_cover_neighbours_and_gaps_rank_by_population(
    spark, tmp_path
):
    hotspot_neighbour, uplink_neighbour, off_grid_neighbour = map(
        world.cell_id, (9, 29, 106)
    )
    population_by_cell = {
        hotspot_neighbour: 30,
        uplink_neighbour: 200,
        off_grid_neighbour: 70,
    }
    tables = world.TABLES | {
        "population_grid": world.GRID
        + [
            (cell, population, world.hexagon_wkt(3, 2.75))
            for cell, population in population_by_cell.items()
        ],
        "mappers_updates": world.MAPPERS_LOG
        + [(cell, False, at("02-24")) for cell in population_by_cell],
    }
    data_dir = write_tables(tmp_path, tables)
    county_filter = "div2_code = '01001'"
    assert rows(gaps.neighbour_coverage(spark, data_dir).filter(county_filter)) == [
        ("usa", "01001", 600, 100, 130)
    ]
    assert rows(
        gaps.top_uncovered_cells(spark, data_dir, limit=3)
        .filter(county_filter)
        .drop("region", "div2_code")
    ) == [
        (1, LOST_BOTH, 200, 0.4),
        (2, uplink_neighbour, 200, 0.4),
        (3, off_grid_neighbour, 70, 0.14),
    ]
