"""Read GeoJSON, GeoPackage and zipped shapefiles from ``(file_name, source, content)`` rows into a common schema.

A readable file produces one ``FEATURE_SCHEMA`` row per feature, numbered from 0 in file order, with no conversion or
repair. Attributes are stored as strings alongside the types the file declares, since each file has its own schema.
An unreadable file produces a single row with an ``error`` and no features.
"""

import itertools
import pickle
import sqlite3
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, min_by, when

from cellreach.config import SOURCES, Source
from cellreach.functions.batches import ShapeBatch, lengths_to_offsets
from cellreach.functions.wkt import GEOMETRY_TYPE
from cellreach.operators.columns import (
    repartition_by_input_size,
    ensure_parallelism,
    union_all,
)
from cellreach.scratch import broadcast_if_small, materialize
from cellreach.sources.geojson import scan_geojson
from cellreach.sources.geopackage import (
    read_validated_chunks,
    decode_features,
    get_chunk_id_ranges,
    open_read_only,
    read_layer,
    iter_raw_parts,
)
from cellreach.sources.layers import ALL_FEATURES, Layer
from cellreach.sources.shapefile import read_shapefile

FEATURE_SCHEMA = (
    "file_name string, source string, feature_no bigint, crs string, field_types map<string, string>,"
    f" attributes map<string, string>, geometry {GEOMETRY_TYPE}, error string"
)

_PART_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "source": pa.string(),
        "first_no": pa.int64(),
        "part": pa.binary(),
        "error": pa.string(),
    }
)
_FEATURES_PER_BATCH = 2000
# Exceptions the decoders raise on a corrupt file.
_CORRUPT_FILE_ERRORS = (
    ValueError,
    TypeError,
    LookupError,
    EOFError,
    OSError,
    RuntimeError,
    sqlite3.Error,
    struct.error,
    zipfile.BadZipFile,
    zlib.error,
)


def read_landed_files(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Read a file, directory or glob pattern as ``(file_name, source, content)`` rows for one source."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(
        col("path").alias("file_name"), lit(source).alias("source"), "content"
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows individually, so that only one file at a time is copied out of its batch."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield from batch.slice(row_index, 1).to_pylist()


def _iter_feature_rows(
    layer: Layer, file_name: str, source: str, first_no: int
) -> Iterator[tuple]:
    for feature_no, (record, shape) in enumerate(
        zip(layer.records, layer.shapes), first_no
    ):
        yield file_name, source, feature_no, layer.crs, layer.field_types, record, shape, None


def _format_error(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"


def _make_error_row(
    file_name: str, source: str, error: str, feature_no: int | None = None
) -> tuple:
    return file_name, source, feature_no, None, {}, [], None, error


def _split_file(
    size: int, file_name: str, source: str, content: bytes
) -> Iterator[dict]:
    file_metadata = {"file_name": file_name, "source": source}
    try:
        for part_index, part in enumerate(iter_raw_parts(content, size)):
            yield file_metadata | {
                "first_no": part_index * size,
                "part": pickle.dumps(part),
            }
    except _CORRUPT_FILE_ERRORS as exc:
        yield file_metadata | {"error": _format_error(exc)}


def _read_part(
    file_name: str,
    source: str,
    first_no: int | None,
    part: bytes | None,
    error: str | None,
) -> Iterable[tuple]:
    if error is None:
        try:
            return _iter_feature_rows(
                decode_features(*pickle.loads(part)), file_name, source, first_no
            )
        except _CORRUPT_FILE_ERRORS as exc:
            error = _format_error(exc)
    return [_make_error_row(file_name, source, error, first_no)]


def _read_file(
    wanted: range,
    file_name: str,
    source: str,
    content: bytes,
    file_format: str,
    encoding: str | None,
) -> Iterable[tuple]:
    try:
        if file_format == "geopackage":
            parts = read_validated_chunks(content, _FEATURES_PER_BATCH, wanted)
        else:
            parts = [read_shapefile(content, encoding, wanted)]
    except _CORRUPT_FILE_ERRORS as exc:
        return [_make_error_row(file_name, source, _format_error(exc))]
    indexed_parts = zip(parts, itertools.count(wanted.start, _FEATURES_PER_BATCH))
    return (
        row
        for layer, first_no in indexed_parts
        for row in _iter_feature_rows(layer, file_name, source, first_no)
    )


def _to_record_batches(features: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    def to_string_array(values: Iterable[str | None]) -> pa.Array:
        return pa.array(list(values), pa.string())

    for batch in itertools.batched(features, _FEATURES_PER_BATCH):
        file_name, source, feature_no, crs, field_types, records, shapes, error = zip(
            *batch
        )
        offsets = pa.array(lengths_to_offsets(list(map(len, records))), pa.int32())
        keys = to_string_array(itertools.chain(*field_types))
        yield pa.record_batch(
            {
                "file_name": to_string_array(file_name),
                "source": to_string_array(source),
                "feature_no": pa.array(feature_no, pa.int64()),
                "crs": to_string_array(crs),
                "field_types": pa.MapArray.from_arrays(
                    offsets,
                    keys,
                    to_string_array(itertools.chain(*map(dict.values, field_types))),
                ),
                "attributes": pa.MapArray.from_arrays(
                    offsets, keys, to_string_array(itertools.chain(*records))
                ),
                "geometry": ShapeBatch.from_lists(shapes).to_arrow(),
                "error": to_string_array(error),
            }
        )


def _source_setting(sources: Iterable[Source], setting_name: str) -> Column:
    """Return a column with the value of the given setting for each row's source."""
    cases = (
        when(col("source") == source.name, getattr(source, setting_name))
        for source in sources
    )
    return coalesce(*cases, lit(None).cast("string"))


def scan_features(
    files_df: DataFrame,
    sources: Iterable[Source] | None = None,
    wanted: range = ALL_FEATURES,
) -> DataFrame:
    """Decode only the ``wanted`` features of each file, optionally filtering the files to the given sources.

    Each file is read with its source's format and encoding. If no format is configured, it is detected by magic bytes.
    """

    def read_binary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            row for file in _rows(batches) for row in _read_file(wanted, **file)
        )

    source_configs = list(SOURCES.values() if sources is None else sources)
    if sources is not None:
        files_df = files_df.filter(
            col("source").isin([source.name for source in source_configs])
        )
    detected_format = expr(
        """
        CASE WHEN startswith(content, binary('SQLite')) THEN 'geopackage'
             WHEN startswith(content, binary('PK')) THEN 'shapefile' ELSE 'geojson' END"""
    )
    with_format_df = ensure_parallelism(
        files_df.select("file_name", "source", "content"), "file_name"
    ).withColumns(
        {
            "file_format": coalesce(
                _source_setting(source_configs, "file_format"), detected_format
            ),
            "encoding": _source_setting(source_configs, "encoding"),
        }
    )
    formats = (
        {None} if sources is None else {source.file_format for source in source_configs}
    )
    scans = []
    if formats != {"geojson"}:
        scans.append(
            with_format_df.filter("file_format != 'geojson'").mapInArrow(
                read_binary, FEATURE_SCHEMA
            )
        )
    if formats & {"geojson", None}:
        scans.append(
            scan_geojson(with_format_df.filter("file_format = 'geojson'"), wanted)
        )
    return union_all(scans)


def scan_geopackages_in_parts(
    files_df: DataFrame, features_per_part: int = 500
) -> DataFrame:
    """Read all features of uniquely named GeoPackages. One task splits each file, and parts are decoded in parallel.

    A corrupt part makes the whole file unreadable, so the features are materialized before they are returned.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _rows(batches):
            for part in _split_file(features_per_part, **file):
                yield pa.RecordBatch.from_pylist([part], _PART_SCHEMA)

    def decode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            row for part in _rows(batches) for row in _read_part(**part)
        )

    input_df = ensure_parallelism(
        files_df.select("file_name", "source", "content"), "file_name"
    )
    parts_df = input_df.mapInArrow(
        split_files,
        "file_name string, source string, first_no bigint, part binary, error string",
    )
    decoded_df = materialize(
        repartition_by_input_size(parts_df, "file_name", "first_no").mapInArrow(
            decode_parts, FEATURE_SCHEMA
        )
    )
    first_error = min_by(F.struct(*decoded_df.columns), F.struct("feature_no")).alias(
        "first"
    )
    errors_df = (
        decoded_df.filter("error IS NOT NULL")
        .groupBy("file_name")
        .agg(first_error)
        .select("first.*")
    )
    failed_files_df = broadcast_if_small(
        errors_df.select(col("file_name").alias("failed_name"))
    )
    valid_df = decoded_df.join(
        failed_files_df, expr("file_name <=> failed_name"), "left_anti"
    )
    return valid_df.unionByName(
        errors_df.withColumn("feature_no", lit(None).cast("bigint"))
    )


def scan_large_geopackage(
    spark: SparkSession,
    path: str,
    source: str,
    wanted: range = ALL_FEATURES,
    features_per_task: int = 100_000,
) -> DataFrame:
    """Read the ``wanted`` features of a GeoPackage too large to fit in a row, using one task per ID range.

    SQLite needs random access, so ``path`` must be on a file system mounted on every executor. Corrupt data fails
    the job.
    """

    def find_ranges(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open_read_only(path) as database:
            for first_no, first_id, count in get_chunk_id_ranges(
                database, wanted, features_per_task
            ):
                yield pa.record_batch(
                    {"first_no": [first_no], "first_id": [first_id], "count": [count]}
                )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open_read_only(path) as database:
            for id_range in (row for batch in batches for row in batch.to_pylist()):
                layer = read_layer(
                    database, range(id_range["count"]), id_range["first_id"]
                )
                yield from _to_record_batches(
                    _iter_feature_rows(layer, path, source, id_range["first_no"])
                )

    ranges_df = materialize(
        spark.range(0, 1, 1, 1).mapInArrow(
            find_ranges, "first_no long, first_id long, count long"
        )
    )
    partition_id = expr(f"int(first_no DIV {features_per_task})")
    return ranges_df.repartitionById(
        max(ranges_df.count(), 1), partition_id
    ).mapInArrow(read_ranges, FEATURE_SCHEMA)


def attributes_as_json() -> Column:
    """Serialize a feature's attributes to a JSON object, casting each value to the type its file declares."""
    return expr("""
        to_json(transform_values(attributes, (name, value) -> coalesce(
          CASE field_types[name] WHEN 'bigint' THEN try_cast(value AS bigint)::variant
                                 WHEN 'double' THEN try_cast(value AS double)::variant
                                 WHEN 'boolean' THEN try_cast(value AS boolean)::variant END,
          value::variant)))""")
