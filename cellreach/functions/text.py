"""Decoding of bytes, HTML and JSON."""

import html

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    decode,
    from_json,
    get,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    upper,
    when,
    xxhash64,
    zip_with,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches from an ampersand up to the first character that cannot appear in a character reference.
_HTML_ENTITY_PATTERN = r"&[^\t\n\f <&]*"


def decode_text(data: Column, encoding: Column) -> Column:
    """Decode bytes as ISO-8859-1 if ``encoding`` specifies it, otherwise as UTF-8 with U+FFFD for invalid bytes."""
    as_utf8 = make_valid_utf8(data.cast("string"))
    return when(upper(encoding) == "ISO-8859-1", decode(data, "ISO-8859-1")).otherwise(
        as_utf8
    )


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only the space character."""
    return regexp_replace(trim(text), r"(?U)\A\s+|\s+\z", "")


def _unescape(references: pa.Array) -> pa.Array:
    return pa.array(
        (list(map(html.unescape, row.as_py() or ())) for row in references),
        pa.list_(pa.string()),
    )


def unescape_html(text: Column) -> Column:
    """Unescape named and numeric HTML character references. Only the references are sent to the Python UDF."""
    unescaped = arrow_udf(_unescape, "array<string>")(
        regexp_extract_all(text, lit(_HTML_ENTITY_PATTERN), 0)
    )
    segments = split(text, _HTML_ENTITY_PATTERN)
    return array_join(
        zip_with(
            segments, unescaped, lambda segment, entity: concat_ws("", segment, entity)
        ),
        "",
    )


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse like ``from_json``, but return null unless the entire text is exactly one standard JSON value.

    ``from_json`` alone stops reading after the first value and returns partial results on error. Here the text is
    wrapped in an envelope whose trailing checksum field is reached only if everything before it parses. The
    checksum is a hash of the text, so the input cannot forge the end of the envelope.
    """
    checksum = xxhash64(text)
    envelope = concat(
        lit('{"values":['), text, lit('],"seal":'), checksum.cast("string"), lit("}")
    )
    parsed = from_json(
        envelope, f"struct<values: array<{schema}>, seal: bigint>", _STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(result: Column) -> Column:
        return when(
            (result["seal"] == checksum) & (array_size(result["values"]) == 1),
            get(result["values"], 0),
        )

    return transform(array(parsed), unwrap_if_valid)[0]


def parse_json_listing(
    text: Column, array_field: str, element_schema: str, *text_fields: str
) -> Column:
    """Parse a JSON object with records in ``array_field`` into a struct of that array and ``text_fields``.

    The array is null unless the entire text is such an object. A malformed element keeps its position, with null
    fields; only inputs that contain one are parsed a second time, element by element.
    """

    def parse(element_type: str) -> Column:
        fields = [
            f"{array_field}: array<{element_type}>",
            *(f"{name}: string" for name in text_fields),
        ]
        return parse_strict_json(text, f"struct<{', '.join(fields)}>")

    fallback_records = transform(
        parse("string")[array_field], lambda element: from_json(element, element_schema)
    )
    parsed = transform(
        array(parse(element_schema)),
        lambda listing: struct(
            coalesce(listing[array_field], fallback_records).alias(array_field),
            *(listing[name].alias(name) for name in text_fields),
        ),
    )
    return parsed[0]
