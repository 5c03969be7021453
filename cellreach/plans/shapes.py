"""Table-level geometry and H3 grid transformations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, when

from cellreach.config import MAP_TOLERANCE_METRES
from cellreach.functions import geometry, projections, wkt
from cellreach.jobs import validation
from cellreach.operators import deliveries, grid, measures, shapes
from cellreach.operators.columns import ensure_parallelism
from cellreach.plans.inputs import Inputs, Location
from cellreach.sources.warehouse import Warehouse

# Indices of the multipolygon parts excluded from the mainland mask.
OUTLYING_PIECES = range(1, 10)


def _read_staged_features(spark: SparkSession, data_dir: Location) -> DataFrame:
    return Inputs.at(spark, data_dir).read("boundary_features")


def _read_complete_features(spark: SparkSession, data_dir: Location) -> DataFrame:
    return shapes.parse_complete_features(
        _read_staged_features(spark, data_dir), "feature_id"
    )


def geometry_from_wkt(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Parse each staged feature's WKT without repairing it, and classify it as ok, missing, empty or malformed."""
    return shapes.parse_features(
        _read_staged_features(spark, data_dir), "feature_id"
    ).select(
        "feature_id",
        when(col("geometry").isNotNull(), "ok")
        .otherwise(wkt.status("wkt"))
        .alias("status"),
        "geometry",
        array_size("geometry").alias("piece_count"),
        geometry.ring_count("geometry").alias("ring_count"),
        geometry.vertex_count("geometry").alias("vertex_count"),
    )


def geometry_to_wkt(
    spark: SparkSession, data_dir: Location, decimals: int = 6
) -> DataFrame:
    """Serialize each complete geometry as normalized WKT with a fixed number of decimal places."""
    return _read_complete_features(spark, data_dir).select(
        "feature_id", wkt.to_wkt("geometry", decimals).alias("wkt")
    )


def reproject_boundaries(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Reproject each complete geometry to longitude and latitude. Report and drop features with an unknown CRS."""
    validation.report_unknown_crs(
        Warehouse.fresh(spark), _read_staged_features(spark, data_dir)
    )
    return (
        shapes.reproject(_read_complete_features(spark, data_dir))
        .filter(projections.is_supported("crs"))
        .select(
            "feature_id",
            col("crs").alias("source_crs"),
            "geometry",
            *geometry.bounds("geometry", "lon", "lat")
        )
    )


def repair_geometry(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Repair each complete geometry in its source CRS. Quarantine features that cannot be parsed or repaired."""
    repaired = validation.repair_or_quarantine(
        Warehouse.fresh(spark), _read_staged_features(spark, data_dir), "feature_id"
    )
    return repaired.select(
        "feature_id",
        wkt.to_wkt("geometry").alias("wkt"),
        "area",
        array_size("geometry").alias("piece_count"),
        (geometry.ring_count("geometry") - array_size("geometry")).alias("hole_count"),
    )


def simplify_boundaries(
    spark: SparkSession,
    data_dir: Location,
    tolerance_metres: float = MAP_TOLERANCE_METRES,
) -> DataFrame:
    """Simplify each complete geometry for map display, staying within the tolerance of the original boundary."""
    simplified = shapes.simplify(
        _read_complete_features(spark, data_dir),
        tolerance_metres / projections.metres_per_unit("crs"),
    )
    return simplified.select(
        "feature_id",
        wkt.to_wkt("geometry").alias("wkt"),
        "vertices_before",
        "vertices_after",
    )


def fit_vertex_budget(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find the smallest simplification tolerance, in steps of 0.1 m, that halves each source's vertex count."""
    return shapes.fit_vertex_budget(
        _read_complete_features(spark, data_dir), "source", share=0.5
    )


def explode_parts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Explode each complete geometry into single polygons and flag those included in the mainland mask."""
    return shapes.explode_pieces(
        _read_complete_features(spark, data_dir), "feature_id", OUTLYING_PIECES
    )


def centroids(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the planar centroid and area of every grid cell and every administrative area that has a geometry."""
    inputs = Inputs.at(spark, data_dir)
    cell_metrics = measures.measure_cells(inputs.read("population_grid"))
    areas = ensure_parallelism(
        inputs.read("admin_areas").filter("geography IS NOT NULL"), "area_id"
    )
    area_metrics = measures.measure_shapes(
        areas.withColumn("geometry", wkt.parse("geography"))
    )
    return cell_metrics.selectExpr(
        "'cell' AS kind", "h3_index AS shape_id", "lon", "lat", "area"
    ).union(
        area_metrics.selectExpr(
            "'area'", "concat_ws(':', region, layer, code)", "lon", "lat", "area"
        )
    )


def index_cells(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Derive the H3 index of every staged population hexagon from its geometry alone."""
    features = (
        Inputs.at(spark, data_dir).read("population_features").filter("wkt IS NOT NULL")
    )
    return deliveries.index_delivery(features).select("fid", "h3_index", "population")


def cell_centers(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the centre latitude and longitude of every valid cell in either coverage log."""
    inputs = Inputs.at(spark, data_dir)
    cell_ids = (
        inputs.read("explorer_updates")
        .select("h3_index")
        .union(inputs.read("mappers_updates").select("h3_index"))
    )
    return grid.cell_centers(cell_ids.distinct())


def polyfill_boundaries(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the cells whose centre lies within each staged boundary, including unpopulated cells."""
    return grid.polyfill(
        shapes.reproject(_read_complete_features(spark, data_dir)), ["feature_id"]
    )
