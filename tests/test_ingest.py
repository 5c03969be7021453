"""Tests for reading and loading source files. The corrupt files used here are synthetic."""

import io
import json
import logging
import sqlite3
import struct
import zipfile
from collections import Counter
from contextlib import closing

import pytest
from pyspark.sql.functions import spark_partition_id

from cellreach.config import SOURCES, Source
from cellreach.jobs import assembly, ingest
from cellreach.operators.grid import cell_centers
from cellreach.plans import ingest as plans
from cellreach.plans.ingest_sql import INGEST_COUNTY_TABLE
from cellreach.sources import geopackage, shapefile
from cellreach.sources.feature_files import (
    read_landed_files,
    scan_features,
    scan_geopackages_in_parts,
    scan_large_geopackage,
)
from cellreach.sources.layers import feature_range
from cellreach.sources.shapefile import identify_crs
from cellreach.sources.tables import InputTables
from cellreach.sources.warehouse import Warehouse
from tests import files, plane, small_world
from tests.support import read_table, records, rows, run_sql, table, write_tables

POLYGON_WITH_HOLE = [[plane.box(0, 0, 4, 4), plane.box(1, 1, 2, 2)]]
DISJOINT_POLYGONS = [[plane.box(10, 0, 12, 2)], [plane.box(14, 0, 15, 1)]]
SELF_INTERSECTING_POLYGON = [[[(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]]]
FEATURES = [
    ({"CODE": "01", "Näme": "Québec"}, POLYGON_WITH_HOLE),
    ({"CODE": "02", "Näme": "Nowhere"}, None),
    ({"CODE": "02", "Näme": None}, DISJOINT_POLYGONS),
    ({"CODE": "04", "Näme": 'Say "hi"'}, SELF_INTERSECTING_POLYGON),
]
SAMPLE_FILES = {
    "a.geojson": files.geojson(FEATURES),
    "b.gpkg": files.geopackage(FEATURES, {"CODE": "TEXT", "Näme": "TEXT"}),
    "c.zip": files.shapefile(FEATURES, ["CODE", "Näme"]),
}


@pytest.fixture(scope="module")
def made_dir(tmp_path_factory):
    """Write input tables with one or two synthetic files for each configured source."""
    population_features = [
        (
            {"population": count},
            plane.project_polygons(small_world.HEXAGON, "EPSG:3857"),
        )
        for count in (2.5, -0.5, None)
    ]
    population_features += [
        ({"population": 9.0}, None),
        ({"population": 1.0}, [[plane.box(0, 0, 1, 1)]]),
    ]
    nuts_attributes = {
        "NUTS_ID": "UK",
        "LEVL_CODE": 0,
        "CNTR_CODE": "UK",
        "NAME_LATN": "Île",
        "MOUNT_TYPE": 2.5,
        "URBN_TYPE": None,
    }
    conic_geometry = plane.project_polygons(
        [[plane.box(-100, 50, -98, 51)]], "EPSG:3347"
    )
    province_features = [({"PRUID": "04", "PRENAME": "Québec"}, conic_geometry)]
    source_files = [
        (
            "p.gpkg",
            "population",
            files.geopackage(population_features, {"population": "REAL"}, 3857),
        ),
        (
            "w.gpkg",
            "world",
            files.geopackage(
                [({"GID_0": " aB ", "extra": 7}, DISJOINT_POLYGONS)],
                {"GID_0": "TEXT", "extra": "INT"},
            ),
        ),
        (
            "n1.geojson",
            "nuts",
            files.geojson(
                [(nuts_attributes | {"FID": "x", "id": 1}, SELF_INTERSECTING_POLYGON)]
            ),
        ),
        (
            "n2.geojson",
            "nuts",
            files.geojson(
                [
                    ({}, None),
                    (nuts_attributes | {"NAME_LATN": "Later"}, POLYGON_WITH_HOLE),
                ]
            ),
        ),
        (
            "cp.zip",
            "can_province",
            files.shapefile(
                province_features, ["PRUID", "PRENAME"], files.CONIC_PRJ, "latin-1"
            ),
        ),
        ("cc.zip", "can_census", b""),
        (
            "as.zip",
            "aus_state",
            files.shapefile(
                [({"STE_CODE21": "1"}, DISJOINT_POLYGONS)],
                ["STE_CODE21"],
                'GEOGCS["Mars"]',
            ),
        ),
        (
            "al.zip",
            "aus_lga",
            files.shapefile(
                [({}, None), ({"LGA_NAME21": "Łąka"}, POLYGON_WITH_HOLE)],
                ["LGA_CODE21", "LGA_NAME21"],
            ),
        ),
    ]
    return write_tables(
        tmp_path_factory.mktemp("made"),
        small_world.TABLES | {"source_files": source_files},
    )


def test_all_formats_load_identical_rows(spark, warehouse):
    files_df = table(
        spark,
        "source_files",
        [(name, "districts", data) for name, data in SAMPLE_FILES.items()],
    )
    loaded_df = ingest.load_files(warehouse, files_df).tables["districts"]
    expected = [
        (0, "01", "Québec", 15.0, 10),
        (2, "02", None, 5.0, 10),
        (3, "04", 'Say "hi"', 2.0, 5),
    ]
    assert rows(
        loaded_df, "file_name", "feature_no", "code", "näme", "area", "stored_vertices"
    ) == [(name, *feature) for name in SAMPLE_FILES for feature in expected]


def test_source_config_can_drop_cast_and_derive_columns(spark, warehouse):
    source = Source(
        "districts",
        "",
        "geojson",
        {"CODE": "bigint"},
        ("Näme",),
        {"weight": "code * area"},
    )
    files_df = table(
        spark, "source_files", [("a.geojson", source.name, SAMPLE_FILES["a.geojson"])]
    )
    loaded_df = ingest.load_features(
        warehouse, scan_features(files_df, [source]), [source]
    ).tables[source.name]
    assert (
        rows(loaded_df, "code", "weight") == [(1, 15.0), (2, 10.0), (4, 8.0)]
        and "näme" not in loaded_df.columns
    )


def test_corrupt_file_yields_one_error_and_no_features(spark):
    corrupt_files = [
        b"",
        b"<html>Not found</html>",
        b"\xff\xfe{}",
        b"{}",
        b'{"features": [{"geometry": {"type": "Point"}}]}',
    ]
    corrupt_files += [
        data[:size]
        for data in SAMPLE_FILES.values()
        for size in (20, len(data) // 2, len(data) - 1)
    ]
    corrupt_files += [SAMPLE_FILES["a.geojson"] + b"}", SAMPLE_FILES["b.gpkg"][:-4096]]
    scanned_df = scan_features(
        table(
            spark,
            "source_files",
            [(f"{n:02}", "any", data) for n, data in enumerate(corrupt_files)],
        )
    )
    assert rows(
        scanned_df.selectExpr("file_name", "feature_no", "error IS NOT NULL")
    ) == [(f"{n:02}", None, True) for n in range(len(corrupt_files))]


def test_geojson_accepts_byte_order_mark_and_z_coordinates(spark):
    content = b"\xef\xbb\xbf" + files.geojson(
        [({"b": 1.5, "B": True}, [[[(0, 0, 9), (1, 0, 9), (0, 1, 9)]]])]
    )
    (feature,) = scan_features(
        table(
            spark,
            "source_files",
            [("f", "any", content), ("none", "any", files.geojson([]))],
        )
    ).collect()
    assert feature.geometry == [[[[0, 0], [1, 0], [0, 1]]]]
    assert feature.field_types == {"b": "double", "B": "boolean"}


@pytest.mark.parametrize(
    ("description", "crs"),
    [
        (files.CONIC_PRJ, "EPSG:3347"),
        (files.CONIC_PRJ.replace("49.0", "45.0"), None),
        (files.GEOGRAPHIC_PRJ, "EPSG:7844"),
        ('GEOGCS["GCS_WGS_1984"]', "EPSG:4326"),
        ('GEOGCS["GCS_North_American_1983"]', "EPSG:4269"),
        ('GEOGCS["GCS_ETRS_1989"]', "EPSG:4258"),
        (
            'PROJCS["UTM",GEOGCS["WGS 84",AUTHORITY["EPSG","4326"]],UNIT["metre",1]]',
            None,
        ),
        ('PROJCS["UTM",GEOGCS["WGS 84"],AUTHORITY["EPSG","32633"]]', "EPSG:32633"),
        ("", None),
    ],
)
def test_identify_crs_returns_epsg_code_or_none(description, crs):
    assert identify_crs(description) == crs


def test_large_geopackage_range_scan_matches_full_scan(spark, tmp_path):
    path = tmp_path / "large.gpkg"
    path.write_bytes(files.geopackage(FEATURES * 6, {"CODE": "TEXT"}))
    full_df = scan_features(read_landed_files(spark, str(path), "any")).drop(
        "file_name"
    )
    assert rows(
        scan_large_geopackage(spark, str(path), "any", features_per_task=5).drop(
            "file_name"
        )
    ) == rows(full_df)
    assert (
        full_df.count()
        == scan_large_geopackage(spark, str(path), "any", feature_range(5, 0)).count()
        == 24
    )
    range_df = scan_large_geopackage(
        spark, str(path), "any", feature_range(3, 12), features_per_task=5
    )
    assert rows(range_df.drop("file_name")) == rows(full_df)[3:15]
    assert sorted(rows(range_df.groupBy(spark_partition_id()).count(), "count")) == [
        (2,),
        (5,),
        (5,),
    ]


def test_geopackage_is_decoded_in_parallel_and_fails_atomically(spark):
    valid_gpkg = files.geopackage(FEATURES * 25, {"CODE": "TEXT"})
    # Synthetic failures: a file with one corrupt geometry among valid ones, and a truncated file.
    contents = {
        "sound": valid_gpkg,
        "broken": b"XX\0\3".join(valid_gpkg.rsplit(b"GP\0\3", 1)),
        "short": valid_gpkg[:-1],
    }
    files_df = table(
        spark,
        "source_files",
        [(name, "any", content) for name, content in contents.items()],
    )
    scanned_df = scan_geopackages_in_parts(files_df, features_per_part=3)
    assert rows(scanned_df) == rows(scan_features(files_df))
    assert rows(scanned_df.groupBy("file_name").count()) == [
        ("broken", 1),
        ("short", 1),
        ("sound", 100),
    ]
    partition_ids = set(
        rows(scanned_df.filter("file_name = 'sound'").select(spark_partition_id()))
    )
    assert len(partition_ids) >= min(2, spark.sparkContext.defaultParallelism)


def test_range_read_decodes_only_requested_features(monkeypatch):
    decoded = []
    monkeypatch.setattr(geopackage, "_read_shape", decoded.append)
    monkeypatch.setattr(shapefile, "_read_polygon", decoded.append)
    for reader, name in (
        (geopackage.read_geopackage, "b.gpkg"),
        (shapefile.read_shapefile, "c.zip"),
    ):
        assert reader(SAMPLE_FILES[name], wanted=feature_range(2, 1)).records == [
            ["02", None]
        ]
    assert len(decoded) == 2


def test_extracts_polygons_from_geometry_collections_and_skips_points(spark, warehouse):
    point = {"type": "Point", "coordinates": [1, 2]}
    parts = [
        point,
        {"type": "Polygon", "coordinates": POLYGON_WITH_HOLE[0]},
        {"type": "MultiPolygon", "coordinates": DISJOINT_POLYGONS},
    ]
    geometries = [point, {"type": "GeometryCollection", "geometries": parts}]
    content = json.dumps(
        {"features": [{"geometry": geometry} for geometry in geometries]}
    ).encode()
    result = ingest.load_files(
        warehouse, table(spark, "source_files", [("mixed", "districts", content)])
    )
    assert rows(result.tables["districts"], "feature_no", "area") == [(1, 20.0)]
    assert rows(result.tally) == [("districts", 0, 2)]


def test_file_with_too_many_attributes_is_reported_and_other_files_load(
    spark, warehouse
):
    wide_geojson = files.geojson(
        [({f"A{i}": 1 for i in range(12_000)}, DISJOINT_POLYGONS)]
    )
    source_files = [
        (name, "districts", data)
        for name, data in {"0.geojson": wide_geojson, **SAMPLE_FILES}.items()
    ]
    result = ingest.load_files(warehouse, table(spark, "source_files", source_files))
    assert rows(result.tally) == [("districts", 1, 12)] and result.tables[
        "districts"
    ].columns[2:4] == ["code", "näme"]
    assert rows(warehouse.read(ingest.UNREADABLE_FILES), "file_name") == [
        ("0.geojson",)
    ]


def test_raw_scans_preserve_types_and_crs_and_log_unreadable_files(
    spark, made_dir, caplog
):
    def get_first_features(scan) -> dict[str, tuple]:
        first_rows = rows(
            scan(spark, made_dir).filter("feature_no = 0"),
            "file_name",
            "crs",
            "attributes",
        )
        return {
            name: (crs, json.loads(attributes)) for name, crs, attributes in first_rows
        }

    assert get_first_features(plans.scan_geojson)["n1.geojson"] == (
        "EPSG:4326",
        {"NUTS_ID": "UK", "CNTR_CODE": "UK", "NAME_LATN": "I\u0302le", "FID": "x"}
        | {"LEVL_CODE": 0, "MOUNT_TYPE": 2.5, "URBN_TYPE": None, "id": 1},
    )
    assert get_first_features(plans.scan_geopackage) == {
        "p.gpkg": ("EPSG:3857", {"population": 2.5}),
        "w.gpkg": ("EPSG:4326", {"GID_0": " aB ", "extra": 7}),
    }
    assert get_first_features(plans.scan_shapefile)["cp.zip"] == (
        "EPSG:3347",
        {"PRUID": "04", "PRENAME": "Québec"},
    )
    assert "cc.zip" in caplog.text


def test_population_ingest_rounds_counts_and_assigns_cell_ids(spark, made_dir):
    loaded_df = plans.ingest_population_grid(spark, made_dir)
    cell = "8842f6c401fffff"
    assert rows(loaded_df, "feature_no", "h3_index", "population") == [
        (0, cell, 3),
        (1, cell, -1),
        (2, cell, None),
        (4, None, 1),
    ]


def test_europe_ingest_rounds_class_codes_and_preserves_text(spark, made_dir):
    assert rows(plans.ingest_europe_boundaries(spark, made_dir).drop("geography")) == [
        ("n1.geojson", 0, "UK", 0, "UK", "Île", 3, None, None, 2.0),
        ("n2.geojson", 1, "UK", 0, "UK", "Later", 3, None, None, 15.0),
    ]


def test_canada_ingest_decodes_text_and_reprojects_coordinates(spark, made_dir):
    (row,) = rows(plans.ingest_canada_boundaries(spark, made_dir).drop("geography"))
    assert row == pytest.approx(
        ("cp.zip", 0, "can_province", "04", "Québec", None, None, None, 2, -99, 50.5)
    )


def test_australia_ingest_requires_geometry_and_known_crs(spark, made_dir, caplog):
    loaded_df = plans.ingest_australia_boundaries(spark, made_dir)
    assert rows(loaded_df.drop("geography")) == [
        ("al.zip", 1, "aus_lga", None, None, None, "Łąka", 15.0)
    ]
    assert "as.zip" in caplog.text and "unknown coordinate system" in caplog.text


def test_world_ingest_preserves_attributes(spark, made_dir):
    loaded_df = plans.ingest_world_boundaries(spark, made_dir)
    assert rows(loaded_df.drop("geography")) == [
        ("w.gpkg", 0, " aB ", None, None, None, 5.0)
    ]


def test_reload_overwrites_tables_with_descriptions_and_test_mode_is_isolated(
    spark, made_dir, warehouse
):
    files_df = InputTables(spark, made_dir).read("source_files")
    initial_rows = rows(
        ingest.load_files(warehouse, files_df, ["nuts", "world", "can_census"]).tables[
            "nuts"
        ]
    )
    ingest.load_files(warehouse, files_df, ["nuts"])
    ingest.load_files(warehouse, files_df, ["nuts"], start=1, rows=1, test=True)

    assert rows(spark.table(warehouse.qualified("nuts"))) == initial_rows
    assert (
        spark.catalog.getTable(warehouse.qualified("nuts")).description
        == SOURCES["nuts"].description
    )
    assert not {"id", "fid"} & set(warehouse.read("nuts").columns)
    assert rows(warehouse.read("world"), "extra") == [(7,)]
    assert rows(warehouse.read(ingest.UNREADABLE_FILES), "file_name") == [("cc.zip",)]
    assert rows(
        spark.table(f"{warehouse.name}_test.nuts"), "file_name", "feature_no"
    ) == [("n2.geojson", 1)]
    assert rows(assembly.assemble_world_areas(warehouse), "gid_0", "extra") == [
        (" aB ", 7)
    ]
    with pytest.raises(ValueError, match="unknown source: moon"):
        ingest.load_public_sources(
            warehouse, InputTables(spark, made_dir), ["nuts", "moon"]
        )


def test_region_is_replaced_only_if_div2_areas_are_loaded(spark, made_dir, warehouse):
    district_geojson = files.geojson(
        [
            (
                {
                    "NUTS_ID": "UKZ9",
                    "LEVL_CODE": 2,
                    "CNTR_CODE": "UK",
                    "NAME_LATN": " ",
                },
                DISJOINT_POLYGONS,
            )
        ]
    )
    district_file_df = table(
        spark, "source_files", [("n3.geojson", "nuts", district_geojson)]
    )
    files_df = InputTables(spark, made_dir).read("source_files").union(district_file_df)
    ingest.load_files(warehouse, files_df, assembly.BOUNDARY_COLUMNS)
    assembled_df = assembly.assemble_admin_areas(
        warehouse, table(spark, "admin_areas", small_world.ADMIN_AREAS)
    )
    unchanged_rows = [
        (*area[1:4], area[6]) for area in small_world.ADMIN_AREAS if area[1] != "europe"
    ]
    loaded_rows = [
        ("europe", "div1", "UK", "Later"),
        ("europe", "div2", "UKZ9", "UKZ9"),
    ]
    assert rows(assembled_df, "region", "layer", "code", "name") == sorted(
        unchanged_rows + loaded_rows
    )
    assert rows(warehouse.read(assembly.REGIONS_NOT_LOADED)) == [
        ("canada", 4),
        ("usa", 6),
    ]


def stored_vertices(file_name: str, content: bytes) -> list[int] | None:
    """Count each feature's vertices in a sample file from sizes and indexes, without decoding geometries."""
    try:
        if file_name.endswith(".geojson"):
            json_geometries = [
                json.dumps(feature["geometry"])
                for feature in json.loads(content)["features"]
            ]
            return [
                sum(text.count(f"{digit}]") for digit in range(10))
                for text in json_geometries
            ]
        if file_name.endswith(".zip"):
            archive = zipfile.ZipFile(io.BytesIO(content))
            shp, shx = (
                archive.read(file_name.replace(".zip", suffix))
                for suffix in (".shp", ".shx")
            )
            return [
                (
                    struct.unpack_from("<i", shp, 2 * offset_words + 48)[0]
                    if length_words > 2
                    else 0
                )
                for offset_words, length_words in struct.iter_unpack(">ii", shx[100:])
            ]
        with closing(sqlite3.connect(":memory:")) as connection:
            connection.deserialize(content or b"empty")
            (layer,) = connection.execute(
                "SELECT table_name FROM gpkg_geometry_columns"
            ).fetchone()
            return [
                None if blob else 0
                for (blob,) in connection.execute(
                    f"SELECT geom FROM {layer} ORDER BY fid"
                )
            ]
    except (ValueError, zipfile.BadZipFile, sqlite3.Error):
        return None


@pytest.fixture(scope="module")
def sample_files(data_dir):
    return [
        row | {"vertices": stored_vertices(row["file_name"], row["content"])}
        for row in read_table(data_dir, "source_files")
    ]


def test_sample_file_scans_return_all_features_and_vertices(
    spark, data_dir, sample_files
):
    expected_counts = {
        (file["file_name"], n): count
        for file in sample_files
        for n, count in enumerate(file["vertices"] or ())
    }
    actual_counts = {
        (name, n): count
        for name, n, count in rows(
            plans.scan_source_features(spark, data_dir),
            *ingest.FEATURE_KEY,
            "vertex_count",
        )
    }
    assert actual_counts.keys() == expected_counts.keys()
    assert all(
        count >= 4 if expected_counts[key] is None else count == expected_counts[key]
        for key, count in actual_counts.items()
    )

    format_dfs = (
        scan(spark, data_dir)
        for scan in (plans.scan_geojson, plans.scan_geopackage, plans.scan_shapefile)
    )
    wkt_rows = [
        row for df in format_dfs for row in rows(df, *ingest.FEATURE_KEY, "wkt")
    ]
    assert {
        (name, n): text.count(",") + 1 if text else 0 for name, n, text in wkt_rows
    } == actual_counts

    expected_range_rows = sorted(
        (*key, count)
        for key, count in actual_counts.items()
        if 1 <= key[1] <= 3 and count
    )
    assert (
        rows(plans.ingest_row_range(spark, data_dir).drop("source"))
        == expected_range_rows
    )


def test_sample_load_reconciles_counts_and_stores_valid_geometries(
    spark, data_dir, sample_files, jts, caplog
):
    warehouse = Warehouse.fresh(spark)
    with caplog.at_level(logging.INFO, "cellreach"):
        stats_by_source = {
            source: stats
            for source, *stats in rows(
                ingest.load_public_sources(warehouse, InputTables(spark, data_dir))
            )
        }
    assert "loaded population: rows=" in caplog.text and "people=" in caplog.text

    pages = read_table(data_dir, "county_pages")
    country_count = len(read_table(data_dir, "countries"))
    county_count = len(run_sql(INGEST_COUNTY_TABLE, data_dir))
    assert stats_by_source.pop("counties") == [
        len(pages),
        sum("<pre" not in page["html"] for page in pages),
        county_count,
        county_count,
    ]
    assert stats_by_source.pop("countries") == [1, 0, country_count, country_count + 2]
    assert stats_by_source.keys() == SOURCES.keys()
    for source, stats in stats_by_source.items():
        file_vertex_counts = [
            file["vertices"] for file in sample_files if file["source"] == source
        ]
        has_geometry_counts = Counter(
            count != 0 for counts in file_vertex_counts for count in counts or ()
        )
        stored_rows = records(warehouse.read(source))
        assert stats == [
            len(file_vertex_counts),
            file_vertex_counts.count(None),
            has_geometry_counts.total(),
            has_geometry_counts[True],
        ]
        assert len(stored_rows) == has_geometry_counts[True]
        for row in stored_rows:
            geometry = jts(row["geography"])
            assert geometry.isValid() and row["area"] == pytest.approx(
                geometry.getArea(), rel=1e-8
            )
            assert row["lon"] == pytest.approx(geometry.getCentroid().getX(), abs=1e-9)

    centers_df = cell_centers(
        warehouse.read("population").selectExpr("h3_index", "lon AS x", "lat AS y")
    )
    assert (
        centers_df.filter("hypot(lon - x, lat - y) < 1e-6").count()
        == stats_by_source["population"][3]
    )
    valid_df = warehouse.read("population").filter("population >= 0")
    assert (
        assembly.assemble_grid(warehouse).count()
        == valid_df.select("h3_index").distinct().count()
    )
