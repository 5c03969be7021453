"""Clean, split and simplify geometries in DataFrames with one shape per row."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    explode_outer,
    flatten,
    floor,
    greatest,
    lit,
    posexplode,
    size,
    when,
)

from cellreach.functions import geometry, projections, repair, thinning, wkt
from cellreach.operators.columns import with_columns_evaluated_once, ensure_parallelism
from cellreach.operators.measures import measure_shapes


def parse_features(features: DataFrame, key: str) -> DataFrame:
    """Parse ``wkt`` into a ``geometry`` column, which is null unless the text is a complete, non-empty shape."""
    return with_columns_evaluated_once(
        ensure_parallelism(features, key), geometry=wkt.try_parse("wkt")
    )


def parse_complete_features(features: DataFrame, key: str) -> DataFrame:
    """Apply :func:`parse_features` and drop rows with a null geometry."""
    return parse_features(features, key).filter("geometry IS NOT NULL")


def reproject(shapes: DataFrame) -> DataFrame:
    """Reproject ``geometry`` from each row's ``crs`` to longitude and latitude; null if the CRS is unknown."""
    return with_columns_evaluated_once(
        shapes, geometry=projections.to_lon_lat("geometry", "crs")
    )


def make_valid(shapes: DataFrame) -> DataFrame:
    """Repair ``geometry``, and add its planar ``area`` and its centroid ``lon``, ``lat``."""
    return measure_shapes(shapes.withColumn("geometry", repair.make_valid("geometry")))


def explode_pieces(
    shapes: DataFrame, key: str, masked_out: Iterable[int] = ()
) -> DataFrame:
    """Explode each shape into one row per polygon; ``in_mask`` is false for the positions in ``masked_out``."""
    return shapes.select(
        key, posexplode("geometry").alias("piece_no", "rings")
    ).withColumns(
        {
            "hole_count": size("rings") - 1,
            "vertex_count": size(flatten("rings")),
            "in_mask": ~col("piece_no").isin(list(masked_out)),
        }
    )


def simplify(shapes: DataFrame, tolerance: Column) -> DataFrame:
    """Close and simplify the rings of ``geometry``, adding ``vertices_before`` and ``vertices_after`` counts."""
    vertex_count = geometry.vertex_count("geometry").cast("long")
    return (
        with_columns_evaluated_once(shapes, geometry=geometry.close_rings("geometry"))
        .withColumns(
            {
                "vertices_before": vertex_count,
                "geometry": thinning.simplify("geometry", tolerance),
            }
        )
        .withColumn("vertices_after", vertex_count)
    )


def fit_vertex_budget(
    shapes: DataFrame, group_key: str, share: float, steps_per_metre: int = 10
) -> DataFrame:
    """Find the smallest simplification tolerance per group that retains at most ``share`` of the vertices.

    Shapes are simplified once to find the tolerance at which each vertex is dropped. The result is read from a
    histogram of those tolerances, which avoids a multi-pass search. It is null if no tolerance meets the budget.
    """
    steps_per_unit = projections.metres_per_unit("crs") * steps_per_metre
    tolerances = thinning.drop_tolerances(
        geometry.close_rings("geometry"), 1 / steps_per_unit
    )
    step = when(
        col("tolerance").isNotNull(),
        greatest(ceil(col("tolerance") * steps_per_unit), lit(1)),
    )
    group_window = Window.partitionBy(group_key)
    total_vertices = F.sum("vertices").over(group_window)
    histogram = (
        shapes.select(group_key, "crs", tolerances.alias("tolerances"))
        .select(group_key, "crs", explode_outer("tolerances").alias("tolerance"))
        .groupBy(group_key, step.alias("step"))
        .agg(count("*").alias("vertices"))
        .withColumns(
            {
                "vertices_before": total_vertices,
                "budget": floor(total_vertices * share),
                "kept": total_vertices
                - F.sum("vertices").over(group_window.orderBy(asc_nulls_last("step"))),
            }
        )
    )
    within_budget = col("step").isNotNull() & (col("kept") <= col("budget"))
    return histogram.groupBy(group_key, "vertices_before", "budget").agg(
        (F.min(when(within_budget, col("step"))) / steps_per_metre).alias(
            "tolerance_m"
        ),
        F.max(when(within_budget, col("kept"))).alias("vertices_after"),
    )
