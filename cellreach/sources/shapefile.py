"""Read polygon features from a zipped shapefile."""

import dataclasses
import io
import itertools
import math
import re
import struct
import zipfile
from collections.abc import Iterator

import numpy as np

from cellreach.functions.batches import Polygons
from cellreach.functions.projections import PROJECTED, LambertConic
from cellreach.sources.layers import ALL_FEATURES, Layer

_FILE_CODE = 9994
_HEADER_BYTES = 100
_NULL_SHAPE = 0
_POLYGON_SHAPES = (5, 15, 25)
# Patterns matched against the CRS description, which usually has no EPSG code.
_GEOGRAPHIC_NAMES = {
    r"GDA_?2020": "EPSG:7844",
    r"NAD_?83|North_American_1983": "EPSG:4269",
    r"ETRS_?(19)?89": "EPSG:4258",
    r"WGS[ _]?(19)?84": "EPSG:4326",
}
_PROJECTED_NAMES = {r"Mercator_Auxiliary_Sphere|Pseudo.Mercator": "EPSG:3857"}


def identify_crs(description: str) -> str | None:
    """Return the EPSG code of the CRS described in a ``.prj`` file, or None if it is not recognised."""
    if authority := re.search(
        r'(?:AUTHORITY|ID)\["EPSG",\s*"?(\d+)"?\]\s*\]\s*$', description
    ):
        return f"EPSG:{authority[1]}"
    if "Lambert_Conformal_Conic" in description:
        param_matches = re.findall(r'PARAMETER\["(\w+)",([^\]]+)\]', description)
        declared_params = {name.lower(): float(value) for name, value in param_matches}
        for crs, projection in PROJECTED.items():
            required_params = [
                field.name
                for field in dataclasses.fields(projection)
                if field.default is dataclasses.MISSING
            ]
            if isinstance(projection, LambertConic) and all(
                math.isclose(
                    declared_params.get(name, math.nan),
                    getattr(projection, name),
                    abs_tol=1e-6,
                )
                for name in required_params
            ):
                return crs
    crs_patterns = _PROJECTED_NAMES if "PROJCS" in description else _GEOGRAPHIC_NAMES
    return next(
        (
            crs
            for pattern, crs in crs_patterns.items()
            if re.search(pattern, description)
        ),
        None,
    )


def _read_polygon(record: memoryview) -> Polygons | None:
    (shape_type,) = struct.unpack_from("<i", record)
    if shape_type == _NULL_SHAPE:
        return None
    if shape_type not in _POLYGON_SHAPES:
        raise ValueError(f"shape type {shape_type} is no polygon")
    ring_count, vertex_count = struct.unpack_from("<II", record, 36)
    ring_offsets = np.frombuffer(record, "<i4", ring_count, 44).tolist()
    points = np.frombuffer(
        record, "<f8", 2 * vertex_count, 44 + 4 * ring_count
    ).reshape(-1, 2)
    polygons: Polygons = []
    for start, end in zip(ring_offsets, [*ring_offsets[1:], vertex_count]):
        ring = points[start:end]
        x, y = (ring - ring[:1]).T
        # Shapefiles distinguish holes from exterior rings only by winding order: holes are counter-clockwise.
        if polygons and x[:-1] @ y[1:] > x[1:] @ y[:-1]:
            polygons[-1].append(ring)
        else:
            polygons.append([ring])
    return polygons or None


def _iter_shape_records(data: bytes) -> Iterator[memoryview]:
    file_code, length_in_words = struct.unpack_from(">i20xi", data)
    if file_code != _FILE_CODE or len(data) < 2 * length_in_words:
        raise ValueError("the .shp file is damaged")
    offset, view = _HEADER_BYTES, memoryview(data)
    while offset < 2 * length_in_words:
        end = offset + 8 + 2 * struct.unpack_from(">I", data, offset + 4)[0]
        yield view[offset + 8 : end]
        offset = end


def _read_attributes(
    data: bytes, encoding: str, wanted: range
) -> tuple[dict[str, str], list[list[str | None]]]:
    record_count, header_size, record_size = struct.unpack_from("<IHH", data, 4)
    if not record_size or len(data) < header_size + record_count * record_size:
        raise ValueError("the .dbf file is damaged")
    field_types, field_spans, field_offset = {}, [], 1
    for offset in range(32, header_size - 31, 32):
        if data[offset] == 0x0D:
            break
        name, dbf_type, width, decimals = struct.unpack_from("<11sc4xBB", data, offset)
        numeric_type = "double" if decimals or dbf_type == b"F" else "bigint"
        field_types[name.split(b"\0")[0].decode(encoding, "replace")] = (
            numeric_type if dbf_type in b"NF" else "string"
        )
        field_spans.append((field_offset, field_offset + width))
        field_offset += width
    return field_types, [
        [
            data[offset + start : offset + end]
            .strip(b" \0")
            .decode(encoding, "replace")
            or None
            for start, end in field_spans
        ]
        for offset in range(
            header_size, header_size + record_count * record_size, record_size
        )[wanted.start : wanted.stop]
    ]


def read_shapefile(
    content: bytes, encoding: str | None = None, wanted: range = ALL_FEATURES
) -> Layer:
    """Read the single shapefile in a zip archive.

    Text is decoded with ``encoding``, falling back to the encoding in the ``.cpg`` file and then to UTF-8.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        members = {
            name.lower(): name
            for name in archive.namelist()
            if not name.startswith("__MACOSX/")
        }
        stems = [name.removesuffix(".shp") for name in members if name.endswith(".shp")]
        if len(stems) != 1:
            raise ValueError(f"expected one .shp file, found {len(stems)}")
        shp, dbf, prj, cpg = (
            archive.read(members[name]) if name in members else b""
            for name in (
                f"{stems[0]}.{suffix}" for suffix in ("shp", "dbf", "prj", "cpg")
            )
        )
    shapes = list(
        map(
            _read_polygon,
            itertools.islice(_iter_shape_records(shp), wanted.start, wanted.stop),
        )
    )
    field_types, records = _read_attributes(
        dbf, encoding or cpg.decode().strip() or "UTF-8", wanted
    )
    if len(records) != len(shapes):
        raise ValueError(f"{len(shapes)} shapes but {len(records)} records")
    return Layer(
        identify_crs(prj.decode(errors="replace")), field_types, records, shapes
    )
