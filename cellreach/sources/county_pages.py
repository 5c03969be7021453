"""Parser for fixed-width county tables in scraped web pages with schema ``(page_id, fetched_at, html)``.

The table is the text of the first ``pre`` element. Line 1 (zero-based) is the header and line 2 is a separator row
of dashes, so column names and widths are inferred per page.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from cellreach.functions import text
from cellreach.operators.columns import with_columns_evaluated_once

# Maps each output column name to its source header and data type.
COUNTY_COLUMNS = {
    "county": ("County", "string"),
    "hasc": ("HASC", "string"),
    "fips": ("FIPS", "string"),
    "pop_2010": ("2010 pop.", "bigint"),
    "area_mi": ("Area-mi", "bigint"),
    "area_km": ("Area-km", "bigint"),
    "seat": ("Seat", "string"),
}

# Maximum width of the last field, which may extend past the separator row.
LAST_FIELD_WIDTH = 99

_PRE_START = r"(?is)<pre(?:\s[^>]*)?>"


def has_table() -> Column:
    """Return whether a page contains a ``pre`` element."""
    return col("html").rlike(_PRE_START)


def _field_spans(separator: Column) -> Column:
    """Return the ``(start, width)`` of each field, spanning a run of dashes and the character after it."""
    widths = transform(
        regexp_extract_all(separator, lit("-+"), 0), lambda dashes: length(dashes) + 1
    )
    return transform(
        widths,
        lambda width, i: struct(
            aggregate(F.slice(widths, 1, i), lit(1), lambda acc, x: acc + x).alias(
                "start"
            ),
            when(i == size(widths) - 1, LAST_FIELD_WIDTH)
            .otherwise(width)
            .alias("width"),
        ),
    )


def _extract_field(line: Column, span: Column) -> Column:
    return text.strip(line.substr(span["start"], span["width"]))


def _find_span_by_header(header: str) -> Column:
    return get(
        F.filter("spans", lambda span: _extract_field(get("lines", 1), span) == header),
        0,
    )


def _cast_field(field: Column, data_type: str) -> Column:
    value = replace(field, lit(","))
    return (
        value
        if data_type == "string"
        else regexp_substr(value, lit(r"\A[0-9]+\z")).try_cast(data_type)
    )


def scan_fixed_width(
    pages: DataFrame, columns: Mapping[str, tuple[str, str]] = COUNTY_COLUMNS
) -> DataFrame:
    """Parse each line into ``(page_id, fetched_at, line_no, *columns)``, skipping blank, header and separator lines.

    Fields are trimmed and commas are removed. Numeric fields are null unless they then contain only digits.
    """
    table = regexp_extract("html", rf"{_PRE_START}(.*?)(?:</pre\s*>|\z)", 1)
    without_tags = regexp_replace(table, r"</?[A-Za-z][^<>]*>", "")
    page_lines = pages.select(
        "page_id",
        "fetched_at",
        split(text.unescape_html(without_tags), "\r\n").alias("lines"),
    )
    with_spans = with_columns_evaluated_once(
        page_lines.withColumn("spans", _field_spans(get("lines", 2))),
        not_data=array(
            lit(""), text.strip(get("lines", 1)), text.strip(get("lines", 2))
        ),
        **{name: _find_span_by_header(header) for name, (header, _) in columns.items()},
    )
    line = col("line")
    return (
        with_spans.select("*", posexplode_outer("lines").alias("line_no", "line"))
        .filter(~array_contains("not_data", text.strip(line)))
        .select(
            "page_id",
            "fetched_at",
            "line_no",
            *(
                _cast_field(_extract_field(line, col(name)), data_type).alias(name)
                for name, (_, data_type) in columns.items()
            ),
        )
    )
