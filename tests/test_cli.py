"""CLI tests using the ``small_world`` dataset."""

import pyarrow.parquet as pq
import pytest

from cellreach.cli import main
from tests import files, plane
from tests import small_world as world
from tests.support import make_arrow_table, at, rows


@pytest.fixture
def run(spark, small_dir, warehouse, capsys, monkeypatch):
    """Return a function that runs a CLI command and splits each output line into column values."""
    monkeypatch.setattr("cellreach.cli.build_session", lambda: spark)

    def run_command(command: str) -> list[list[str]]:
        main(
            [
                "--inputs",
                small_dir,
                "--warehouse",
                warehouse.root,
                "--database",
                warehouse.name,
                *command.split(),
            ]
        )
        return [
            [field.strip() for field in line.split("|")[1:-1]]
            for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_end_to_end_update(spark, run, warehouse):
    for command in ("refresh history", "geopop usa", "snapshots"):
        run(command)
    assert run("survey --dry-run --now 2024-03-01")[3][:5] == [
        "usa",
        "7",
        "5",
        "1",
        "2",
    ]
    run("survey --now 2024-03-01 usa")
    run("worklist --now 2024-03-01")
    assert rows(
        spark.table(warehouse.qualified("probe_targets")).groupBy("h3_index").count()
    ) == [(world.ISLAND, 7)]
    assert {row[0]: row[-3:] for row in run("regions") if row}["usa"] == [
        "1023",
        "707",
        "69.1",
    ]
    assert [world.OFF_GRID] in run("query covered_hexes")


def test_builds_geopop_from_downloaded_files(run, warehouse, tmp_path):
    hexagon = plane.project_polygons(world.HEXAGON, "EPSG:3857")
    (tmp_path / "people.gpkg").write_bytes(
        files.geopackage(
            [({"population": 12.0}, hexagon)], {"population": "REAL"}, 3857
        )
    )
    area = {
        "NUTS_ID": "UKZ9",
        "LEVL_CODE": 2,
        "CNTR_CODE": "UK",
        "NAME_LATN": "Far away",
    }
    (tmp_path / "areas.geojson").write_bytes(
        files.geojson([(area, [[plane.box(65, 21, 66, 22)]])])
    )

    assert ["countries", "1", "0", "2", "3"] in run("setup countries")
    run(f"load population --large-geopackage {tmp_path}/people.gpkg")
    run(f"load nuts --files {tmp_path}/*.geojson")
    run("assemble")
    assert ["kept", "1"] in run("deliver")
    run("geopop europe")
    assert rows(warehouse.read("geopop")) == [
        ("europe", "8842f6c401fffff", "UK", "UKZ9", 12)
    ]


def test_serve_populates_views(run, warehouse):
    for command in ("geopop canada", "serve --every 0 --now 2024-03-01", "validate"):
        run(command)
    assert warehouse.read("log_faults").isEmpty()
    assert ["10", "500", "500", "100.0", "Birch"] in run(
        "views div1_canada_by_province"
    )


def test_streamed_results_and_survey_cycles_update_gaps(run, warehouse, tmp_path):
    for command in ("deliver", "refresh history geopop", "gaps --baseline"):
        run(command)
    pq.write_table(
        make_arrow_table("mappers_updates", [(world.ISLAND, True, at("02-29"))]),
        tmp_path / "landed.parquet",
    )
    run(f"stream {tmp_path} --every 0")
    assert sorted(row[1:] for row in run("cycles --now 2024-03-02") if row[1:])[
        ::2
    ] == [["add", "true", "1"], ["refresh", "true", "2"]]
    closed_gaps = {row[0] for row in run("gaps") if row[1:2] == ["NULL"]}
    assert closed_gaps == {world.ISLAND, world.SILENT} and [world.ISLAND] in run(
        "query covered_hexes"
    )
