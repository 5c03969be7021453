"""Load the public sources: feature files, the county list and the country codes."""

import functools
import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    map_keys,
    struct,
    try_element_at,
    when,
)

from cellreach.config import SOURCES, Source, resolve_names
from cellreach.functions import antimeridian, geometry, projections, repair, wkt
from cellreach.functions.numbers import round_to_long, sum_or_zero
from cellreach.jobs.running import log_metrics, write_report, run_concurrently
from cellreach.operators import shapes
from cellreach.operators.areas import with_country_aliases
from cellreach.operators.columns import (
    with_columns_evaluated_once,
    repartition_by_input_size,
    ensure_parallelism,
    union_all,
)
from cellreach.operators.grid import with_cell_ids, with_oversize_ids
from cellreach.operators.measures import measure_shapes
from cellreach.operators.ranking import top_n_per_group
from cellreach.scratch import materialize, staged
from cellreach.session import small_arrow_batches
from cellreach.sources import county_pages
from cellreach.sources.feature_files import scan_features
from cellreach.sources.layers import ALL_FEATURES, feature_range
from cellreach.sources.tables import InputTables
from cellreach.sources.warehouse import Warehouse

COUNTIES, COUNTRIES = "counties", "countries"
PAGES_WITHOUT_TABLE = "county_pages_without_table"
UNREADABLE_FILES = "unreadable_files"

FEATURE_KEY = ["file_name", "feature_no"]
_SHAPE_COLUMNS = ["geography", "area", "lon", "lat", "stored_vertices"]
# Maximum number of attribute columns in a source's table.
MAX_FIELDS = 2_000


@dataclass(frozen=True)
class LoadResult:
    """The tables written by a load, keyed by source, and a ``(source, bad_inputs, rows_read)`` metrics row for each."""

    tables: dict[str, DataFrame]
    tally: DataFrame


def clean_features(features: DataFrame, grid_sources: Sequence[str]) -> DataFrame:
    """Reproject and repair each feature's geometry, producing ``geography`` as WKT with its area and centroid.

    ``stored_vertices`` is null if there is no geometry. Features of ``grid_sources`` get an ``h3_index`` unless they
    are ``oversize``. Those that cross the antimeridian are split in two, but measured as a single shape.
    """
    crs = when(col("crs").isin(*projections.WGS84_COMPATIBLE), "EPSG:4326").otherwise(
        col("crs")
    )
    crs_error = concat(
        lit("unknown coordinate system: "), coalesce("crs", lit("none declared"))
    )
    validated = features.withColumn("crs", crs).withColumns(
        {
            "error": coalesce(
                "error", when(~projections.is_supported("crs"), crs_error)
            ),
            "stored_vertices": geometry.vertex_count("geometry").cast("long"),
        }
    )
    if grid_sources:
        cleaned = _clean_cells(
            shapes.reproject(validated), col("source").isin(list(grid_sources))
        )
    else:
        output_columns = {"geography": wkt.to_wkt("geometry"), "oversize": lit(False)}
        cleaned = shapes.make_valid(shapes.reproject(validated)).withColumns(
            output_columns
        )
    repair_error = "IF(stored_vertices > 0 AND geometry IS NULL, 'feature ' || feature_no || ' cannot be repaired', NULL)"
    return cleaned.withColumn("error", coalesce("error", expr(repair_error))).drop(
        "geometry"
    )


def _clean_cells(reprojected: DataFrame, is_cell: Column) -> DataFrame:
    def replace_if_crossing(replacement: Column) -> Column:
        return when(col("crosses"), replacement).otherwise(col("geometry"))

    flagged = reprojected.withColumn(
        "crosses", is_cell & antimeridian.crosses("geometry")
    )
    repaired = flagged.withColumn(
        "geometry", repair.make_valid(replace_if_crossing(antimeridian.cut("geometry")))
    )
    columns = {
        "geography": wkt.to_wkt("geometry"),
        "geometry": replace_if_crossing(antimeridian.unwrap_longitudes("geometry")),
    }
    indexed = with_cell_ids(measure_shapes(repaired.withColumns(columns)))
    return indexed.withColumn("lon", expr("IF(crosses AND lon > 180, lon - 360, lon)"))


def _infer_field_types(
    features: DataFrame, sources: int
) -> dict[str, dict[str, str]] | None:
    """Infer the narrowest common type of each attribute per source. Returns None if a source exceeds ``MAX_FIELDS``."""
    # An attribute has at most four distinct types plus null, so exceeding this row count means a source is too wide.
    field_types = (
        features.select("source", explode("field_types"))
        .distinct()
        .limit(5 * MAX_FIELDS * sources + 1)
    )
    types_by_field = defaultdict(set)
    for source, name, data_type in field_types.collect():
        types_by_field[source, name] |= {data_type} - {None}
    schemas = defaultdict(dict)
    for (source, name), types in sorted(types_by_field.items()):
        schemas[source][name] = (
            min(types)
            if len(types) == 1
            else "double" if types == {"bigint", "double"} else "string"
        )
    return (
        schemas
        if all(len(schema) <= MAX_FIELDS for schema in schemas.values())
        else None
    )


def _reject_wide_files(features: DataFrame) -> DataFrame:
    """Set an error on files whose attributes exceed their source's column limit. Narrower files take priority."""
    fields = features.select(
        "source", "file_name", explode(map_keys("field_types")).alias("name")
    ).distinct()
    narrowest = F.min(struct("count", "file_name")).alias("narrowest")
    priorities = (
        fields.join(fields.groupBy("file_name").count(), "file_name")
        .groupBy("source", "name")
        .agg(narrowest)
    )
    allowed = top_n_per_group(
        priorities, ["source"], ["narrowest", "name"], MAX_FIELDS, "name"
    )
    wide_files = (
        fields.join(allowed, ["source", "name"], "left_anti")
        .selectExpr("file_name", "true AS wide")
        .distinct()
    )
    return features.join(materialize(wide_files), "file_name", "left").withColumns(
        {
            "error": when(
                col("wide"), f"its table would have over {MAX_FIELDS} attributes"
            ).otherwise(col("error")),
            "field_types": when(isnull("wide"), col("field_types")),
        }
    )


def _unique_column_name(attribute: str, existing_names: Iterable[str]) -> str:
    name = re.sub(r"\W", "_", attribute.lower()) or "_"
    while name in existing_names:
        name += "_"
    return name


def _cast_attribute(name: str, data_type: str) -> Column:
    text = try_element_at("attributes", lit(name))
    if data_type == "bigint":
        rounded = round_to_long(text.try_cast("double"))
        return when(text.rlike(r"\A-?\d+\z"), text.try_cast("bigint")).otherwise(
            rounded
        )
    return text.try_cast(data_type)


def _write_source(
    warehouse: Warehouse,
    cleaned: DataFrame,
    source: Source,
    found: dict[str, str],
    has_oversize: bool,
) -> DataFrame:
    rows = cleaned.filter(col("source") == source.name).filter(
        "error IS NULL AND stored_vertices IS NOT NULL"
    )
    key_columns = [*FEATURE_KEY, "h3_index"] if source.cell_grid else FEATURE_KEY
    if source.cell_grid and has_oversize:
        oversize = with_columns_evaluated_once(
            rows.filter("oversize"), geometry=wkt.parse("geography")
        )
        rows = with_oversize_ids(rows, oversize, FEATURE_KEY)
    attributes = {}
    for name, data_type in {**source.fields, **found, **source.fields}.items():
        if name not in source.drop:
            attributes[
                _unique_column_name(name, [*key_columns, *_SHAPE_COLUMNS, *attributes])
            ] = _cast_attribute(name, data_type)
    typed = rows.select(
        *key_columns,
        *(value.alias(name) for name, value in attributes.items()),
        *_SHAPE_COLUMNS,
    )
    derived = typed.withColumns(
        {name: expr(expression) for name, expression in source.derived.items()}
    )

    observation = Observation()
    population_metrics = (
        [F.sum("population").alias("people")] if source.cell_grid else []
    )
    observed = derived.observe(
        observation, F.count("*").alias("rows"), *population_metrics
    )
    table = warehouse.replace(
        re.sub("[^a-z0-9]", "_", source.name.lower()) or "_",
        observed,
        source.description,
    )
    log_metrics(f"loaded {source.name}", observation.get)
    return table


def record_unreadable_files(
    warehouse: Warehouse, features: DataFrame, sources: Sequence[str] | None = None
) -> DataFrame:
    """Record the files that failed to load, replacing earlier entries for ``sources`` (default: all sources)."""
    failed = (
        features.filter("error IS NOT NULL")
        .select("file_name", "source", "error")
        .distinct()
    )
    if sources is not None and warehouse.exists(UNREADABLE_FILES):
        failed = failed.unionByName(
            warehouse.read(UNREADABLE_FILES).filter(~col("source").isin(list(sources)))
        )
    return write_report(
        warehouse,
        UNREADABLE_FILES,
        "Source files that could not be read",
        failed,
        logging.WARNING,
    )


def load_features(
    warehouse: Warehouse, features: DataFrame, sources: Sequence[Source]
) -> LoadResult:
    """Overwrite each source's table with its features that have a geometry, and record the files that failed.

    The cleaned features are staged once, with counts collected in the same pass. Schema inference and each table
    write then read only the columns and sources that they need.
    """
    names = [source.name for source in sources]
    observation = Observation()
    source_metrics = {
        metric: array(
            *(count_if((col("source") == name) & condition) for name in names)
        ).cast("array<long>")
        for metric, condition in {
            "read": isnull("error"),
            "oversize": col("oversize"),
        }.items()
    }
    transformed = clean_features(
        features, [source.name for source in sources if source.cell_grid]
    )
    observed = transformed.observe(
        observation,
        *(counts.alias(metric) for metric, counts in source_metrics.items()),
    )
    with small_arrow_batches(features.sparkSession), staged(
        observed, "source"
    ) as cleaned:
        read_counts, oversize_counts = (
            observation.get["read"],
            observation.get["oversize"],
        )
        if (schemas := _infer_field_types(cleaned, len(names))) is None:
            cleaned = _reject_wide_files(cleaned)
            schemas, (read_counts,) = (
                _infer_field_types(cleaned, len(names)),
                cleaned.agg(source_metrics["read"]).first(),
            )
        writes = (
            functools.partial(
                _write_source,
                warehouse,
                cleaned,
                source,
                schemas[source.name],
                count > 0,
            )
            for source, count in zip(sources, oversize_counts)
        )
        *tables, failed = run_concurrently(
            warehouse.spark,
            *writes,
            lambda: record_unreadable_files(warehouse, cleaned, names),
        )

    counts = pa.table(
        {
            "source": pa.array(names, pa.string()),
            "rows_read": pa.array(read_counts, pa.int64()),
        }
    )
    failure_counts = failed.groupBy("source").agg(
        count_distinct("file_name").alias("bad_inputs")
    )
    load_metrics = failure_counts.join(
        warehouse.spark.createDataFrame(counts), "source", "right"
    ).fillna(0)
    return LoadResult(dict(zip(names, tables)), load_metrics)


def load_sources(
    warehouse: Warehouse,
    files: DataFrame,
    sources: Sequence[Source],
    row_range: range = ALL_FEATURES,
) -> LoadResult:
    """Load each file's features in ``row_range``. File sizes vary 100x, so features are repartitioned to avoid skew."""
    return load_features(
        warehouse,
        repartition_by_input_size(
            scan_features(files, sources, row_range), *FEATURE_KEY
        ),
        sources,
    )


def load_files(
    warehouse: Warehouse,
    files: DataFrame,
    sources: Iterable[str] | None = None,
    start: int = 0,
    rows: int = 0,
    test: bool = False,
) -> LoadResult:
    """Load the named sources from ``(file_name, source, content)`` rows, defaulting to every source that has files.

    ``start`` and ``rows`` select a range of each file's features. ``test`` writes to the trial namespace instead of
    the production tables.
    """
    if sources is None:
        source_names = sorted(
            row.source for row in files.select("source").distinct().collect()
        )
        selected = [
            SOURCES.get(name) or Source(name, f"Features delivered as {name}")
            for name in source_names
        ]
    else:
        selected = [SOURCES[name] for name in resolve_names("source", sources, SOURCES)]
    return load_sources(
        warehouse.for_trials() if test else warehouse,
        files,
        selected,
        feature_range(start, rows),
    )


def load_counties(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Overwrite the county table with the rows parsed from the captured pages."""
    counties = county_pages.scan_fixed_width(ensure_parallelism(pages, "page_id"))
    without_table = pages.filter(~county_pages.has_table()).select("page_id")
    table, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            COUNTIES, counties, "Counties of the USA with their HASC and FIPS codes"
        ),
        lambda: write_report(
            warehouse,
            PAGES_WITHOUT_TABLE,
            "County pages without a table",
            without_table,
            logging.WARNING,
        ),
    )
    return table


def load_countries(warehouse: Warehouse, countries: DataFrame) -> DataFrame:
    """Overwrite the country lookup table, adding the alias codes that European boundaries use."""
    return warehouse.replace(
        COUNTRIES,
        with_country_aliases(countries),
        "Countries by ISO 3166 code and its aliases",
    )


def load_public_sources(
    warehouse: Warehouse, inputs: InputTables, sources: Iterable[str] | None = None
) -> DataFrame:
    """Load ``sources`` (default: all) and return ``(source, inputs, bad_inputs, rows_read, rows_loaded)`` for each."""
    names = resolve_names("source", sources, [*SOURCES, COUNTIES, COUNTRIES])

    def summarize(rows: DataFrame, source: str, **metrics: Column) -> DataFrame:
        return rows.agg(
            lit(source).alias("source"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )

    def ingest_features() -> list[DataFrame]:
        files = inputs.read("source_files")
        result = load_files(
            warehouse,
            files,
            [name for name in names if name in SOURCES] if sources else None,
        )
        return [
            files.filter(col("source").isin(list(result.tables))).selectExpr(
                "source", "1L AS inputs"
            ),
            result.tally,
            *(
                summarize(table, name, rows_loaded=F.count("*"))
                for name, table in result.tables.items()
            ),
        ]

    def ingest_counties() -> list[DataFrame]:
        pages = inputs.read("county_pages")
        return [
            summarize(
                pages,
                COUNTIES,
                inputs=F.count("*"),
                bad_inputs=count_if(~county_pages.has_table()),
            ),
            summarize(
                load_counties(warehouse, pages),
                COUNTIES,
                rows_read=F.count("*"),
                rows_loaded=F.count("*"),
            ),
        ]

    def ingest_countries() -> list[DataFrame]:
        countries = inputs.read("countries")
        return [
            summarize(
                countries,
                COUNTRIES,
                inputs=lit(1),
                bad_inputs=lit(0),
                rows_read=F.count("*"),
            ),
            summarize(
                load_countries(warehouse, countries),
                COUNTRIES,
                rows_loaded=F.count("*"),
            ),
        ]

    tasks = {
        ingest_features: SOURCES.keys() & names,
        ingest_counties: COUNTIES in names,
        ingest_countries: COUNTRIES in names,
    }
    results = run_concurrently(
        warehouse.spark, *(task for task, is_selected in tasks.items() if is_selected)
    )
    metrics = union_all(df for dfs in results for df in dfs)
    columns = ("inputs", "bad_inputs", "rows_read", "rows_loaded")
    return metrics.groupBy("source").agg(
        *(sum_or_zero(name).alias(name) for name in columns)
    )
