"""Region and public source definitions, and default survey settings."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

# Probe expiry (days) and batch size (cells) for manual surveys and for the long-running service.
EXPIRY_DAYS = 7
BATCH_SIZE = 1000
SERVICE_EXPIRY_DAYS = 3
SERVICE_BATCH_SIZE = 30
SERVICE_PAUSE_SECONDS = 900

# Geometry simplification tolerance, and the maximum number of vertices a map tool will render.
MAP_TOLERANCE_METRES = 7.3
MAP_VERTEX_LIMIT = 1_000_000

# European boundary files use two country codes that differ from ISO 3166.
COUNTRY_ALIASES = {"UK": "GB", "EL": "GR"}

# Postal codes of the 48 contiguous states and the District of Columbia.
CONTIGUOUS_STATES = """
    AL AR AZ CA CO CT DC DE FL GA IA ID IL IN KS KY LA MA MD ME MI MN MO MS MT
    NC ND NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY
""".split()


@dataclass(frozen=True)
class AdminLevel:
    """View configuration for one administrative level of a region.

    ``label`` names both the view and its area name column. ``with_geometry`` includes the geometries needed for
    a choropleth map, simplified with a tolerance of ``simplify_metres`` if set.
    """

    code_column: str
    label: str
    with_geometry: bool = False
    simplify_metres: float | None = None


@dataclass(frozen=True)
class Region:
    """A geographic region that is surveyed and reported as a unit.

    ``country`` is its name in the country report, or None if its first-level areas are themselves countries.
    ``coded_by_abbr`` makes reports identify a first-level area by its abbreviation instead of its code.
    """

    name: str
    div1: AdminLevel
    div2: AdminLevel
    country: str | None
    coded_by_abbr: bool = False

    def with_div1_shapes(self) -> "Region":
        """Return a copy with geometry enabled for the first administrative level."""
        return replace(self, div1=replace(self.div1, with_geometry=True))


# Code column names match each region's official boundary files.
REGIONS = {
    region.name: region
    for region in (
        Region(
            "usa",
            AdminLevel("state", "state_name"),
            AdminLevel("county_fips_code", "county"),
            "USA",
            coded_by_abbr=True,
        ),
        Region(
            "europe",
            AdminLevel("CNTR_CODE", "country"),
            AdminLevel("NUTS_ID", "NUTS_level_2", True),
            None,
        ),
        Region(
            "canada",
            AdminLevel("PRUID", "province"),
            AdminLevel("CDUID", "census_division", True),
            "Canada",
        ),
        Region(
            "australia",
            AdminLevel("STE_CODE21", "state"),
            AdminLevel(
                "LGA_CODE21", "local_government_area", True, MAP_TOLERANCE_METRES
            ),
            "Australia",
        ),
    )
}


@dataclass(frozen=True)
class Source:
    """A public dataset that is delivered as feature files and loaded into a table of the same name.

    The table includes every attribute in the files except those in ``drop``. Columns in ``fields`` are always
    present and cast to the given type; casting to ``bigint`` rounds. ``derived`` adds or replaces columns using SQL
    expressions over the other columns. ``encoding`` overrides a shapefile's declared encoding. ``cell_grid`` marks
    the features as H3 cells, whose ids are then recovered.
    """

    name: str
    description: str
    file_format: str | None = None
    fields: Mapping[str, str] = field(default_factory=dict)
    drop: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    encoding: str | None = None
    cell_grid: bool = False


def _string_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


SOURCES = {
    source.name: source
    for source in (
        Source(
            "population",
            "People per inhabited H3 resolution-8 cell",
            "geopackage",
            {"population": "bigint"},
            cell_grid=True,
        ),
        Source(
            "world",
            "Administrative areas of all countries",
            "geopackage",
            _string_fields("GID_0", "NAME_0", "GID_1", "NAME_1"),
        ),
        Source(
            "nuts",
            "European statistical areas (NUTS) of all levels",
            "geojson",
            _string_fields("NUTS_ID", "CNTR_CODE", "NAME_LATN")
            | dict.fromkeys(
                ("LEVL_CODE", "MOUNT_TYPE", "URBN_TYPE", "COAST_TYPE"), "bigint"
            ),
            drop=("id", "FID"),
        ),
        Source(
            "can_province",
            "Canadian provinces and territories",
            "shapefile",
            _string_fields("PRUID", "PRENAME", "PREABBR"),
            encoding="ISO-8859-1",
        ),
        Source(
            "can_census",
            "Canadian census divisions",
            "shapefile",
            _string_fields("CDUID", "CDNAME", "PRUID"),
            encoding="ISO-8859-1",
        ),
        Source(
            "aus_state",
            "Australian states and territories",
            "shapefile",
            _string_fields("STE_CODE21", "STE_NAME21"),
            encoding="UTF-8",
        ),
        Source(
            "aus_lga",
            "Australian local government areas",
            "shapefile",
            _string_fields("LGA_CODE21", "LGA_NAME21", "STE_CODE21", "STE_NAME21"),
            encoding="UTF-8",
        ),
    )
}


def resolve_names(
    kind: str, requested: Iterable[str] | None, available: Iterable[str]
) -> list[str]:
    """Return the distinct requested names, defaulting to all available. Raise ValueError for unknown names."""
    available = list(available)
    selected = list(dict.fromkeys(requested or available))
    unknown = [name for name in selected if name not in available]
    if unknown:
        raise ValueError(
            f"unknown {kind}: {', '.join(unknown)} (choose from {', '.join(sorted(available))})"
        )
    return selected
