"""Index, validate and upsert staged population deliveries ``(fid, population, wkt)``, which lack cell IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from cellreach.functions import antimeridian, geometry, wkt
from cellreach.functions.numbers import round_to_long
from cellreach.operators.columns import with_columns_evaluated_once, ensure_parallelism
from cellreach.operators.grid import with_cell_ids, with_oversize_ids
from cellreach.operators.shapes import reproject
from cellreach.scratch import materialize

DELIVERY_CRS = "EPSG:3857"
# Decimal places for grid coordinates in degrees, giving a precision of about one centimetre.
GRID_DECIMALS = 7


def _with_lon_lat_geometry(delivery: DataFrame, crs: str) -> DataFrame:
    """Add each row's ``geometry`` in degrees, split in two where it ``crosses`` the antimeridian."""
    reprojected = reproject(
        with_columns_evaluated_once(delivery, geometry=wkt.try_parse("wkt")).withColumn(
            "crs", lit(crs)
        )
    )
    flagged = reprojected.withColumn("crosses", antimeridian.crosses("geometry"))
    split_geometry = geometry.close_rings(
        "filter(transform(cut, piece -> slice(piece, 1, 1)), piece -> size(piece[0]) > 2)"
    )
    return flagged.withColumn(
        "cut", when(col("crosses"), antimeridian.cut("geometry"))
    ).withColumn("geometry", coalesce(split_geometry, "geometry"))


def index_delivery(delivery: DataFrame, crs: str = DELIVERY_CRS) -> DataFrame:
    """Round each row's population and add the ``h3_index`` of its hexagon, or null if no cell matches."""
    unwrapped = when(
        col("crosses"), antimeridian.unwrap_longitudes("geometry")
    ).otherwise(col("geometry"))
    geometries = _with_lon_lat_geometry(
        ensure_parallelism(delivery, "fid"), crs
    ).withColumn("geometry", unwrapped)
    with_bounds = geometries.select(
        *delivery.columns, "geometry", *geometry.bounds("geometry")
    )
    with_centres = with_bounds.selectExpr(
        "*", "(min_x + max_x) / 2 AS lon", "(min_y + max_y) / 2 AS lat"
    )
    indexed = materialize(
        with_cell_ids(with_centres).select(*delivery.columns, "h3_index", "oversize")
    )
    if (oversize := indexed.filter("oversize")).count():
        indexed = with_oversize_ids(
            indexed, _with_lon_lat_geometry(oversize, crs), ["fid"]
        )
    return indexed.drop("oversize").withColumn(
        "population", round_to_long(col("population"))
    )


def rejection_reason() -> Column:
    """Return the reason an indexed row cannot be merged, or null if it is valid."""
    return (
        when(col("h3_index").isNull(), "no_cell")
        .when(col("population").isNull(), "no_population")
        .when(col("population") < 0, "negative_population")
    )


def upsert_delivery(
    grid: DataFrame, indexed: DataFrame, crs: str = DELIVERY_CRS
) -> DataFrame:
    """Upsert each cell's latest valid row into the grid, adding ``old_population`` and ``outcome``.

    New cells use the delivered hexagon in longitude and latitude; existing cells keep their geometry.
    """
    latest_records = (
        indexed.filter(rejection_reason().isNull())
        .groupBy("h3_index")
        .agg(
            F.max(struct("fid", col("population").alias("delivered"), "wkt")).alias(
                "latest"
            )
        )
        .select("h3_index", "latest.*")
    )
    is_new = col("geography").isNull()
    delivered_population = col("delivered")
    existing = grid.select("h3_index", "population", "geography")
    joined = existing.join(latest_records, "h3_index", "full").withColumn(
        "wkt", when(is_new, col("wkt"))
    )
    outcome = (
        when(is_new, "inserted")
        .when(delivered_population.isNull(), "kept")
        .when(delivered_population == col("population"), "unchanged")
        .otherwise("updated")
    )
    return _with_lon_lat_geometry(joined, crs).select(
        "h3_index",
        col("population").alias("old_population"),
        coalesce(delivered_population, "population").alias("population"),
        outcome.alias("outcome"),
        coalesce("geography", wkt.to_wkt("geometry", GRID_DECIMALS)).alias("geography"),
    )
