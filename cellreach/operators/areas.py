"""The administrative hierarchy: codes, parents and names of first- and second-level areas."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    lower,
    min_by,
    struct,
    try_element_at,
    when,
)

from cellreach.config import COUNTRY_ALIASES, REGIONS


def _uses_abbr_codes() -> Column:
    return col("region").isin(
        [region.name for region in REGIONS.values() if region.coded_by_abbr]
    )


def _is_multi_country_region() -> Column:
    return col("region").isin(
        [region.name for region in REGIONS.values() if region.country is None]
    )


def _lookup(mapping: dict[str, str], key_col: str) -> Column:
    return try_element_at(
        create_map(*(lit(code) for pair in mapping.items() for code in pair)),
        col(key_col),
    )


def filter_regions(df: DataFrame, regions: Iterable[str] | None) -> DataFrame:
    """Filter to the given regions, or return all rows if ``regions`` is None."""
    return df if regions is None else df.filter(col("region").isin(list(regions)))


def with_country_aliases(countries: DataFrame) -> DataFrame:
    """Append a copy of each country's row for each alias code that boundary files use for it."""
    alias = _lookup({iso: alias for alias, iso in COUNTRY_ALIASES.items()}, "iso")
    aliased_countries = countries.filter(
        col("iso").isin(list(COUNTRY_ALIASES.values()))
    )
    return countries.unionByName(
        aliased_countries.withColumns({"iso": alias, "iso_lower": lower(alias)})
    )


def _with_country_names(areas: DataFrame, countries: DataFrame) -> DataFrame:
    """Look up ``div1_name`` in ``countries`` where first-level areas are countries, then drop rows with a null name."""
    country_names = countries.select("iso", col("name").alias("country_name"))
    iso = coalesce(_lookup(COUNTRY_ALIASES, "div1_code"), col("div1_code"))
    return (
        areas.join(country_names, iso == col("iso"), "left")
        .withColumn(
            "div1_name",
            when(_is_multi_country_region(), col("country_name")).otherwise(
                col("div1_name")
            ),
        )
        .filter(col("div1_name").isNotNull())
        .select(*areas.columns)
    )


def div1_areas(admin_areas: DataFrame, countries: DataFrame) -> DataFrame:
    """Return one ``(region, div1_code, div1_name, geography)`` row per first-level code that has a name to report."""
    deduplicated = (
        admin_areas.filter(col("layer") == "div1")
        .groupBy(
            "region",
            when(_uses_abbr_codes(), col("abbr"))
            .otherwise(col("code"))
            .alias("div1_code"),
        )
        .agg(
            F.min("name").alias("div1_name"),
            min_by("geography", struct("name", "area_id")).alias("geography"),
        )
    )
    return _with_country_names(deduplicated, countries)


def div2_areas(admin_areas: DataFrame) -> DataFrame:
    """Return the second-level areas as ``(area_id, region, div2_code, div2_name, parent_code, geography)``."""
    return admin_areas.filter("layer = 'div2'").selectExpr(
        "area_id",
        "region",
        "code AS div2_code",
        "name AS div2_name",
        "parent_code",
        "geography",
    )


def lookup_parents(df: DataFrame, admin_areas: DataFrame) -> DataFrame:
    """Add the ``div1_code`` that reports use for each row's ``parent_code``, and the parent's ``div1_name``.

    If no parent matches, the name is null, as is the code in regions that report by abbreviation.
    """
    parents = admin_areas.filter("layer = 'div1'").selectExpr(
        "region", "code AS parent_code", "abbr AS div1_code", "name AS div1_name"
    )
    div1_code = when(_uses_abbr_codes(), col("div1_code")).otherwise(col("parent_code"))
    return df.join(parents, ["region", "parent_code"], "left").withColumn(
        "div1_code", div1_code
    )


def enrich_boundaries(admin_areas: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the second-level areas that have a known parent state, province or country, with its code and name."""
    enriched = _with_country_names(
        lookup_parents(div2_areas(admin_areas), admin_areas), countries
    )
    return enriched.select(
        "region", "div2_code", "div2_name", "div1_code", "div1_name", "geography"
    )
