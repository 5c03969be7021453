"""Convert polygons between well-known text (WKT) and nested coordinate arrays.

A *geometry* is an array of polygons; a polygon is its shell ring followed by its holes; a ring is an
array of ``[x, y]`` vertices. Functions take the name of their input column.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

GEOMETRY_TYPE = "array<array<array<array<double>>>>"


def _list_pattern(item: str) -> str:
    # Possessive quantifiers keep the regex engine from recursing once per vertex.
    return rf"\(\s*+{item}\s*+(?:,\s*+{item}\s*+)*+\)"


_NUMBER_PATTERN = r"[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+"
_POLYGON_PATTERN = _list_pattern(
    _list_pattern(rf"{_NUMBER_PATTERN}\s++{_NUMBER_PATTERN}")
)
_WKT_PATTERN = rf"\A\s*+(?:(?i:POLYGON)\s*+{_POLYGON_PATTERN}|(?i:MULTIPOLYGON)\s*+{_list_pattern(_POLYGON_PATTERN)})\s*+\z"
_EMPTY_WKT_PATTERN = r"(?i)\A\s*+(?:MULTI)?POLYGON\s++EMPTY\s*+\z"

# Doubles are formatted in scientific notation outside [0.001, 10^7), which not every WKT reader accepts.
_LOSSLESS_FORMAT_SQL = """IF(abs({0}) BETWEEN 1e-9 AND 1e-3 OR abs({0}) BETWEEN 1e7 AND 1e11,
                  trim(TRAILING '.' FROM trim(TRAILING '0' FROM string(cast({0} AS decimal(38, 26))))), string({0}))"""


def is_well_formed(wkt_col: str) -> Column:
    """Return whether the WKT is a complete, non-empty, two-dimensional POLYGON or MULTIPOLYGON."""
    return col(wkt_col).rlike(_WKT_PATTERN)


def status(wkt_col: str) -> Column:
    """Classify WKT as ``missing``, ``ok``, ``empty`` or ``malformed``."""
    return (
        when(col(wkt_col).isNull(), "missing")
        .when(is_well_formed(wkt_col), "ok")
        .when(col(wkt_col).rlike(_EMPTY_WKT_PATTERN), "empty")
        .otherwise("malformed")
    )


def parse(wkt_col: str) -> Column:
    """Parse WKT that is known to be well-formed into a geometry, without validation or repair."""
    # After ring separators are replaced with semicolons, the remaining closing parentheses delimit the polygons.
    delimited_sql = (
        rf"regexp_replace(regexp_replace({wkt_col}, r'[\t-\r]', ' '), r'\) *,', ';')"
    )
    return expr(rf"""
        transform(split(trim(TRAILING ') ' FROM substring({delimited_sql}, instr({wkt_col}, '('))), r'\)'), piece ->
          transform(split(trim(LEADING '; ' FROM piece), ';'), ring ->
            transform(split(trim(LEADING '( ' FROM ring), ','), pair ->
              array(try_cast(substring_index(trim(pair), ' ', 1) AS double),
                    try_cast(substring_index(trim(pair), ' ', -1) AS double)))))""")


def try_parse(wkt_col: str) -> Column:
    """Parse unvalidated WKT into a geometry, returning null unless it is well-formed."""
    return when(is_well_formed(wkt_col), parse(wkt_col))


def format_vertex(x: str, y: str) -> Column:
    """Format a coordinate pair as WKT."""
    return expr(
        f"concat({_LOSSLESS_FORMAT_SQL.format(x)}, ' ', {_LOSSLESS_FORMAT_SQL.format(y)})"
    )


def _to_wkt_sql(geometry_col: str, coord_template: str) -> str:
    """Return SQL that formats a geometry as WKT, substituting each coordinate for ``{0}`` in ``coord_template``."""
    vertex_sql = f"concat({coord_template.format('vertex[0]')}, ' ', {coord_template.format('vertex[1]')})"
    polygons_sql = f"""
        array_join(transform({geometry_col}, piece ->
          concat('((', array_join(transform(piece, ring ->
            array_join(transform(ring, vertex -> {vertex_sql}), ', ')), '), ('), '))')), ', ')"""
    is_single = f"size({geometry_col}) = 1"
    return f"concat(IF({is_single}, 'POLYGON ', 'MULTIPOLYGON ('), {polygons_sql}, IF({is_single}, '', ')'))"


def to_wkt(geometry_col: str, decimals: int | None = None) -> Column:
    """Serialize a geometry to consistently formatted WKT, returning null if it has no polygons.

    Coordinates are rounded half away from zero to ``decimals`` places; the default is lossless.
    """
    if decimals is None:
        wkt_sql = f"""transform(array({_to_wkt_sql(geometry_col, "string({0})")}),
                             quick -> IF(contains(quick, 'E'), {_to_wkt_sql(geometry_col, _LOSSLESS_FORMAT_SQL)}, quick))[0]"""
    else:
        coord_template = f"coalesce(string(try_cast({{0}} AS decimal(38, {decimals}))), format_string('%.{decimals}f', {{0}}))"
        wkt_sql = _to_wkt_sql(geometry_col, coord_template)
    return expr(f"CASE WHEN size({geometry_col}) > 0 THEN {wkt_sql} END")
