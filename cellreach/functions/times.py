"""UTC date and time functions that do not depend on the session time zone.

Functions take a column name or any SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    pmod,
    regexp_replace,
    unix_micros,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000


def hour_start_sql(instant: str) -> str:
    """Return SQL that truncates a timestamp to the UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({instant}) / {SECONDS_PER_HOUR}) * {SECONDS_PER_HOUR})"


def hour_start(instant: str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return expr(hour_start_sql(instant))


def time_bucket(instant: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    return expr(f"floor(unix_seconds({instant}) / {bucket_seconds})")


def utc_date(instant: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def hour_label(instant: str) -> Column:
    """Format a timestamp's UTC hour as a string that sorts chronologically, such as ``2024-03-01T06``."""
    hour = pmod(time_bucket(instant, SECONDS_PER_HOUR), lit(24)).cast("string")
    return concat(utc_date(instant).cast("string"), lit("T"), lpad(hour, 2, "0"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Returns null for invalid input."""
    date_re = r"\A\d{4}-\d\d-\d\d"
    offset_re = r"(Z|[-+]\d\d(:?\d\d)?)\z"
    with_time = regexp_replace(text, rf"{date_re}\z", "$0T00:00")
    with_seconds = regexp_replace(with_time, rf"{date_re}[T ]\d\d:\d\d(?!:)", "$0:00")
    normalized = (
        when(text.rlike(rf"{date_re}[T ]\d\d:\d\d:[\d.]+{offset_re}"), text)
        .when(text.rlike(rf"{date_re}[T ]\d\d:\d\d{offset_re}"), with_seconds)
        .when(text.rlike(date_re), concat(with_seconds, lit("Z")))
    )
    return normalized.try_cast("timestamp")
