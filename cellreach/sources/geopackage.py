"""Read polygon features from a GeoPackage, a SQLite file with well-known binary (WKB) geometries."""

import itertools
import math
import sqlite3
import struct
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from pathlib import Path

import numpy as np

from cellreach.functions.batches import Polygons
from cellreach.sources.layers import ALL_FEATURES, Layer

_POLYGON, _MULTIPOLYGON, _COLLECTION = 3, 6, 7
_LEAST_ID = -(2**63)
# Number of doubles in a geometry's envelope, indexed by the envelope type in its header.
_ENVELOPE_DOUBLES = (0, 4, 6, 6, 8)
_SPARK_TYPES = {
    "INT": "bigint",
    "REAL": "double",
    "DOUBLE": "double",
    "FLOAT": "double",
    "BOOLEAN": "boolean",
}


def _read_wkb(blob: bytes, offset: int, pieces: Polygons) -> int:
    """Parse the WKB geometry at ``offset``, append its polygons to ``pieces`` and return its end offset."""
    byte_order = "<" if blob[offset] else ">"
    type_code, count = struct.unpack_from(f"{byte_order}II", blob, offset + 1)
    offset += 9
    zm_flags, geometry_type = divmod(type_code, 1000)
    if geometry_type in (_MULTIPOLYGON, _COLLECTION):
        for _ in range(count):
            offset = _read_wkb(blob, offset, pieces)
        return offset
    if geometry_type != _POLYGON:
        raise ValueError(f"geometry type {type_code} is no polygon")
    ndim, rings = 2 + zm_flags.bit_count(), []
    for _ in range(count):
        (vertex_count,) = struct.unpack_from(f"{byte_order}I", blob, offset)
        rings.append(
            np.frombuffer(
                blob, f"{byte_order}f8", vertex_count * ndim, offset + 4
            ).reshape(-1, ndim)[:, :2]
        )
        offset += 4 + 8 * vertex_count * ndim
    if rings:
        pieces.append(rings)
    return offset


def _read_shape(blob: bytes | None) -> Polygons | None:
    if blob is None:
        return None
    if blob[:2] != b"GP":
        raise ValueError("a shape lacks the GeoPackage header")
    polygons: Polygons = []
    _read_wkb(blob, 8 + 8 * _ENVELOPE_DOUBLES[blob[3] >> 1 & 7], polygons)
    return polygons or None


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _as_text(value: object) -> str | None:
    if value is None:
        return None
    return value.hex() if isinstance(value, bytes) else str(value)


def _find_feature_table(database: sqlite3.Connection) -> tuple[str, str, str | None]:
    feature_tables = database.execute(
        """
        SELECT table_name, column_name, upper(organization) || ':' || organization_coordsys_id
        FROM gpkg_geometry_columns LEFT JOIN gpkg_spatial_ref_sys USING (srs_id)"""
    ).fetchall()
    if len(feature_tables) != 1:
        raise ValueError(f"expected one feature table, found {len(feature_tables)}")
    return feature_tables[0]


def _select_features(
    database: sqlite3.Connection, wanted: range, first_id: int
) -> tuple[str | None, dict[str, str], sqlite3.Cursor]:
    database.text_factory = lambda data: data.decode(errors="replace")
    table, geometry_column, crs = _find_feature_table(database)
    field_types = {
        name: next(
            (
                spark_type
                for keyword, spark_type in _SPARK_TYPES.items()
                if keyword in sqlite_type.upper()
            ),
            "string",
        )
        for name, sqlite_type, is_primary_key in database.execute(
            "SELECT name, type, pk FROM pragma_table_info(?)", [table]
        )
        if not is_primary_key and name.lower() != geometry_column.lower()
    }
    columns = ", ".join(map(_quote_identifier, [geometry_column, *field_types]))
    cursor = database.execute(
        f"SELECT {columns} FROM {_quote_identifier(table)} WHERE rowid >= ? ORDER BY rowid LIMIT ? OFFSET ?",
        [first_id, len(wanted), wanted.start],
    )
    return crs, field_types, cursor


def decode_features(
    crs: str | None, field_types: dict[str, str], rows: list[tuple]
) -> Layer:
    """Decode raw rows, each a geometry blob followed by its attributes, into a layer."""
    return Layer(
        crs,
        field_types,
        [list(map(_as_text, row[1:])) for row in rows],
        [_read_shape(row[0]) for row in rows],
    )


def read_layer(
    database: sqlite3.Connection, wanted: range, first_id: int = _LEAST_ID
) -> Layer:
    """Read the ``wanted`` features of an open GeoPackage, numbered by ascending row ID starting at ``first_id``."""
    crs, field_types, cursor = _select_features(database, wanted, first_id)
    return decode_features(crs, field_types, cursor.fetchall())


@contextmanager
def _open_in_memory(content: bytes) -> Iterator[sqlite3.Connection]:
    if not content.startswith(b"SQLite format 3\0"):
        raise ValueError("not a SQLite file")
    page_size = int.from_bytes(content[16:18], "big")
    if len(content) % (page_size if page_size > 1 else 65536):
        raise ValueError("the file is cut short")
    with closing(sqlite3.connect(":memory:")) as database:
        # Header bytes 18 and 19 may enable write-ahead logging, which in-memory databases do not support.
        database.deserialize(content[:18] + b"\1\1" + content[20:])
        yield database


def read_geopackage(content: bytes, wanted: range = ALL_FEATURES) -> Layer:
    """Open a GeoPackage in memory and read the ``wanted`` features from its single feature table."""
    with _open_in_memory(content) as database:
        return read_layer(database, wanted)


def iter_raw_parts(
    content: bytes, size: int, wanted: range = ALL_FEATURES
) -> Iterator[tuple[str | None, dict[str, str], list[tuple]]]:
    """Yield the ``wanted`` features in undecoded chunks of ``size``, as arguments for :func:`decode_features`."""
    with _open_in_memory(content) as database:
        crs, field_types, cursor = _select_features(database, wanted, _LEAST_ID)
        while rows := cursor.fetchmany(size):
            yield crs, field_types, rows


def read_validated_chunks(
    content: bytes, size: int, wanted: range = ALL_FEATURES
) -> Iterable[Layer]:
    """Read the ``wanted`` features in chunks of ``size``, raising on corrupt data before returning any chunk.

    Chunks after the first are decoded twice, once for validation, to avoid holding them all in memory.
    """

    def iter_remaining_chunks() -> Iterator[Layer]:
        return itertools.starmap(
            decode_features, iter_raw_parts(content, size, wanted[size:])
        )

    first_chunk = read_geopackage(content, wanted[:size])
    if len(first_chunk.records) < size:
        return [first_chunk]
    for _ in iter_remaining_chunks():
        pass
    return itertools.chain([first_chunk], iter_remaining_chunks())


def open_read_only(path: str) -> closing[sqlite3.Connection]:
    """Open a GeoPackage on a mounted file system, read-only and without locking."""
    return closing(
        sqlite3.connect(
            f"{Path(path).absolute().as_uri()}?mode=ro&immutable=1", uri=True
        )
    )


def get_chunk_id_ranges(
    database: sqlite3.Connection, wanted: range, size: int
) -> Iterator[tuple[int, int, int]]:
    """Split the ``wanted`` features into chunks of ``size``, allowing for gaps in the row IDs.

    Yields each chunk's first feature number, first row ID and feature count.
    """
    ids_sql = f"SELECT rowid AS id FROM {_quote_identifier(_find_feature_table(database)[0])} WHERE rowid > ? ORDER BY 1 LIMIT ? OFFSET ?"
    summary_sql = f"SELECT min(id), max(id), count(*) FROM ({ids_sql})"
    last_id, offset = -math.inf, wanted.start
    for first_no in wanted[::size]:
        params = [last_id, min(size, wanted.stop - first_no), offset]
        first_id, last_id, count = database.execute(summary_sql, params).fetchone()
        if not count:
            return
        yield first_no, first_id, count
        offset = 0
