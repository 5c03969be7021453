"""Rounding and aggregation helpers shared by ingestion and reporting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when


def round_to_long(value: Column) -> Column:
    """Round a double to a long, with ties away from zero. Return null for NaN or on overflow."""
    return when((value >= -(2.0**63)) & (value < 2.0**63), F.round(value).cast("long"))


def percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded half up to one decimal place.

    A null numerator is treated as 0. The result is null if the denominator is null or 0.
    """
    numerator, denominator = (
        f"cast({value} AS decimal(19, 0))"
        for value in (f"coalesce({numerator}, 0)", f"nullif({denominator}, 0)")
    )
    return f"(2000 * {numerator} + IF({numerator} < 0, -1, 1) * abs({denominator})) DIV (2 * {denominator}) / 10D"


def percent(numerator: str, denominator: str) -> Column:
    """Return :func:`percent_sql` as a column expression."""
    return expr(percent_sql(numerator, denominator))


def sum_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    """Sum a column over the rows matching an optional condition. Return 0 if there are no non-null values."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )
