"""Read features from GeoJSON files using Spark's built-in JSON parser."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, expr, lit, try_validate_utf8

from cellreach.functions import text
from cellreach.functions.wkt import GEOMETRY_TYPE
from cellreach.operators.columns import with_columns_evaluated_once
from cellreach.sources.layers import ALL_FEATURES

# Nesting depth varies by geometry type, so coordinates are kept as a string until the type is known.
_SHAPE_FIELDS = "type: string, coordinates: string"
COLLECTION_SCHEMA = (
    "struct<features: array<struct<properties: map<string, variant>,"
    f" geometry: struct<{_SHAPE_FIELDS}, geometries: array<struct<{_SHAPE_FIELDS}>>>>>>"
)

# Points and lines have no area, so they contribute no polygons.
_GEOMETRY = f"""
    flatten(transform(
      IF(feature.geometry.type = 'GeometryCollection', feature.geometry.geometries,
         array(struct(feature.geometry.type, feature.geometry.coordinates))),
      part -> from_json(
        CASE WHEN part.type = 'Polygon' THEN concat('[', part.coordinates, ']')
             WHEN part.type = 'MultiPolygon' THEN part.coordinates
             WHEN part.type RLIKE '^(Multi)?(Point|LineString)$' AND part.coordinates IS NOT NULL THEN '[]' END,
        '{GEOMETRY_TYPE}')))"""
_IS_MALFORMED = """
    feature.has_geometry AND coalesce(
      exists(flatten(flatten(feature.geometry)), vertex -> get(vertex, 0) IS NULL OR get(vertex, 1) IS NULL), true)"""
_GEOMETRY_2D = """
    CASE WHEN size(flatten(flatten(feature.geometry))) > 0
         THEN transform(feature.geometry, piece ->
                transform(piece, ring -> transform(ring, v -> slice(v, 1, 2)))) END"""
_SPARK_TYPE = """
    CASE substring_index(schema_of_variant(value), '(', 1)
      WHEN 'VOID' THEN NULL WHEN 'BIGINT' THEN 'bigint' WHEN 'BOOLEAN' THEN 'boolean'
      WHEN 'DECIMAL' THEN 'double' WHEN 'DOUBLE' THEN 'double' ELSE 'string' END"""


def scan_geojson(files_df: DataFrame, wanted: range = ALL_FEATURES) -> DataFrame:
    """Parse ``(file_name, source, content)`` rows into feature rows (see :mod:`cellreach.sources.feature_files`)."""
    content = btrim(
        try_validate_utf8(col("content").cast("string")), lit("\N{BYTE ORDER MARK}")
    )
    collections_df = files_df.select(
        "file_name",
        "source",
        text.parse_strict_json(content, COLLECTION_SCHEMA).alias("file"),
    )
    range_filter_sql = f"filter(file.features, (feature, place) -> place >= {wanted.start} AND place < {wanted.stop})"
    features = expr(
        f"""
        transform({range_filter_sql}, feature -> struct(
          feature.properties AS properties, feature.geometry IS NOT NULL AS has_geometry, {_GEOMETRY} AS geometry))"""
    )
    error = expr(
        f"""
        CASE WHEN features IS NULL THEN 'not a whole GeoJSON feature collection'
             WHEN exists(features, feature -> {_IS_MALFORMED}) THEN 'a geometry is damaged' END"""
    )
    return (
        with_columns_evaluated_once(
            with_columns_evaluated_once(collections_df, features=features), error=error
        )
        .selectExpr(
            "file_name",
            "source",
            "error",
            "posexplode(IF(error IS NULL, features, array(NULL))) AS (place, feature)",
        )
        .selectExpr(
            "file_name",
            "source",
            f"IF(error IS NULL, place + {wanted.start}L, NULL) AS feature_no",
            "IF(error IS NULL, 'EPSG:4326', NULL) AS crs",
            f"transform_values(feature.properties, (name, value) -> {_SPARK_TYPE}) AS field_types",
            "transform_values(feature.properties, (name, value) -> try_cast(value AS string)) AS attributes",
            f"{_GEOMETRY_2D} AS geometry",
            "error",
        )
    )
