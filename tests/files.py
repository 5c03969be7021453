"""Builders for small geospatial test files. A feature is ``(attributes, polygons)``, with None for a null geometry."""

import io
import json
import sqlite3
import struct
import zipfile
from contextlib import closing

from tests.plane import signed_area

GEOGRAPHIC_PRJ = (
    'GEOGCS["GDA2020",DATUM["GDA2020",SPHEROID["GRS_1980",6378137.0,298.257222101]]]'
)
CONIC_PRJ = (
    'PROJCS["Conic",GEOGCS["GCS_North_American_1983"],PROJECTION["Lambert_Conformal_Conic"],'
    'PARAMETER["False_Easting",6200000.0],PARAMETER["False_Northing",3000000.0],'
    'PARAMETER["Central_Meridian",-91.86666666666666],PARAMETER["Standard_Parallel_1",49.0],'
    'PARAMETER["Standard_Parallel_2",77.0],PARAMETER["Latitude_Of_Origin",63.390675],UNIT["Meter",1.0]]'
)


def geojson(features: list) -> bytes:
    def to_geometry(polygons):
        if polygons is None:
            return None
        is_single = len(polygons) == 1
        return {
            "coordinates": polygons[0] if is_single else polygons,
            "type": "Polygon" if is_single else "MultiPolygon",
        }

    records = [
        {"type": "Feature", "properties": attrs, "geometry": to_geometry(polygons)}
        for attrs, polygons in features
    ]
    return json.dumps({"type": "FeatureCollection", "features": records}).encode()


def _gpkg_blob(polygons: list, byte_order: str) -> bytes:
    def pack_wkb_header(geometry_type: int, count: int) -> bytes:
        return struct.pack(f"{byte_order}BII", byte_order == "<", geometry_type, count)

    blob = b"GP\0\3" + bytes(4 + 32) + pack_wkb_header(6, len(polygons))
    for polygon in polygons:
        blob += pack_wkb_header(3, len(polygon))
        for ring in polygon:
            blob += struct.pack(
                f"{byte_order}I{2 * len(ring)}d",
                len(ring),
                *(coord for point in ring for coord in point),
            )
    return blob


def geopackage(features: list, columns: dict[str, str], epsg: int = 4326) -> bytes:
    """Build a GeoPackage with non-contiguous IDs, rows inserted in reverse order and alternating byte orders."""
    columns_ddl = ", ".join(
        f'"{name}" {sql_type}' for name, sql_type in columns.items()
    )
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(
            f"""
            CREATE TABLE gpkg_spatial_ref_sys AS
              SELECT 9 AS srs_id, 'epsg' AS organization, {epsg} AS organization_coordsys_id;
            CREATE TABLE gpkg_geometry_columns AS SELECT 'my areas' AS table_name, 'shape' AS column_name, 9 AS srs_id;
            CREATE TABLE "my areas" (fid INTEGER PRIMARY KEY, shape MULTIPOLYGON, {columns_ddl})"""
        )
        for index, (attrs, polygons) in reversed(list(enumerate(features))):
            row = [
                3 * index + 2,
                polygons and _gpkg_blob(polygons, "<>"[index % 2]),
                *map(attrs.get, columns),
            ]
            connection.execute(
                f'INSERT INTO "my areas" VALUES ({", ".join("?" * len(row))})', row
            )
        connection.commit()
        return connection.serialize()


def _shp_record(polygons: list | None) -> bytes:
    if polygons is None:
        return bytes(4)
    rings = [
        ring[:: 1 if (signed_area(ring) > 0) == bool(i) else -1]
        for polygon in polygons
        for i, ring in enumerate(polygon)
    ]
    offsets = [sum(map(len, rings[:i])) for i in range(len(rings))]
    coords = [coord for ring in rings for point in ring for coord in point]
    return struct.pack(
        f"<i32xii{len(rings)}i{len(coords)}d",
        5,
        len(rings),
        len(coords) // 2,
        *offsets,
        *coords,
    )


def shapefile(
    features: list,
    fields: list[str],
    prj: str = GEOGRAPHIC_PRJ,
    encoding: str = "utf-8",
) -> bytes:
    records = [_shp_record(polygons) for _, polygons in features]
    body = b"".join(
        struct.pack(">ii", number, len(record) // 2) + record
        for number, record in enumerate(records, 1)
    )
    field_width = 24
    dbf = struct.pack(
        "<B3xIHH20x",
        3,
        len(features),
        33 + 32 * len(fields),
        1 + field_width * len(fields),
    )
    dbf += (
        b"".join(
            struct.pack("<11sc4xB15x", name.encode(), b"C", field_width)
            for name in fields
        )
        + b"\r"
    )
    for attrs, _ in features:
        dbf += b" " + b"".join(
            (attrs.get(name) or "").encode(encoding).ljust(field_width)
            for name in fields
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "data/Areas.SHP", struct.pack(">i20xi72x", 9994, 50 + len(body) // 2) + body
        )
        archive.writestr("data/Areas.dbf", dbf)
        archive.writestr("data/Areas.prj", prj)
    return buffer.getvalue()
