"""DuckDB SQL equivalents of the queries in :mod:`cellreach.plans.ingest` that do not read binary files."""

from html.entities import name2codepoint

_HTML_ENTITIES = (
    "MAP {"
    + ", ".join(f"'{name}': {code}" for name, code in name2codepoint.items())
    + "}"
)

INGEST_COUNTY_TABLE = rf"""
    WITH tables AS (
      SELECT page_id, string_split(array_to_string(list_transform(
               regexp_extract_all(regexp_extract(html, '(?is)<pre(\s[^>]*)?>(.*?)</pre>', 2), '&#?\w+;|&|[^&]+'),
               lambda part: coalesce(chr({_HTML_ENTITIES}[regexp_extract(part, '^&(\w+);$', 1)]),
                                     chr(try_cast('0' || nullif(regexp_extract(part, '^&#(\w+);$', 1), '') AS INTEGER)),
                                     part)), ''), E'\r\n') AS lines
      FROM county_pages),
    fields AS (
      SELECT page_id, (1 + coalesce(list_sum(widths[:field_no - 1]), 0))::INTEGER AS start,
             IF(field_no = len(widths), 99, widths[field_no]) AS width, trim(substr(header, start, width)) AS heading
      FROM (SELECT *, generate_subscripts(widths, 1) AS field_no
            FROM (SELECT page_id, lines[2] AS header,
                         list_transform(regexp_extract_all(lines[3], '-+'), lambda run: length(run) + 1) AS widths
                  FROM tables))),
    cut AS (
      SELECT page_id, (place - 1)::INTEGER AS line_no,
             map(list(heading), list(replace(trim(substr(line, start, width), E' \t'), ',', ''))) AS field
      FROM (SELECT *, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM tables)
      JOIN fields USING (page_id)
      WHERE trim(line, E' \t') NOT IN ('', trim(lines[2]), trim(lines[3]))
      GROUP BY page_id, place)
    SELECT page_id, line_no, field['County'] AS county, field['HASC'] AS hasc, field['FIPS'] AS fips,
           try_cast(regexp_extract(field['2010 pop.'], '^\d+$') AS BIGINT) AS pop_2010,
           try_cast(regexp_extract(field['Area-mi'], '^\d+$') AS BIGINT) AS area_mi,
           try_cast(regexp_extract(field['Area-km'], '^\d+$') AS BIGINT) AS area_km,
           field['Seat'] AS seat
    FROM cut"""

LOAD_COUNTRY_CODES = """
    FROM countries
    UNION ALL
    SELECT countries.* REPLACE (alias AS iso, lower(alias) AS iso_lower)
    FROM countries JOIN (VALUES ('GB', 'UK'), ('GR', 'EL')) AS aliases(original, alias) ON iso = original"""
