"""Parse landed responses from the uplink service: ``(child_index, status, body, fetched_at)``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_size, col, when

from cellreach.functions import cells, text
from cellreach.operators.columns import with_columns_evaluated_once, ensure_parallelism

UPLINK_SCHEMA = "struct<rssi: int, snr: double, timestamp: string>"
# No uplink has this placeholder field, so the parser skips all of the real fields.
_COUNT_ONLY_SCHEMA = "struct<unread: string>"

STATUS_OK = 200
STATUS_THROTTLED = 429
# The service returns an internal server error for cells it has no data for.
STATUS_NO_DATA = 500

_NO_UPLINKS = '{"uplinks":[]}'


def parse_uplinks(body: Column, schema: str = UPLINK_SCHEMA) -> Column:
    """Parse the uplinks in a response body. Null unless the entire body is a JSON object with an ``uplinks`` array."""
    uplinks = text.parse_json_listing(body, "uplinks", schema)["uplinks"]
    # Fast path: most responses are exactly this string, so skip JSON parsing for them.
    return when(body == _NO_UPLINKS, array().cast(f"array<{schema}>")).otherwise(
        uplinks
    )


def classify_responses(responses_df: DataFrame, detailed: bool = False) -> DataFrame:
    """Add ``uplinks``, ``uplink_count``, ``outcome`` and the numeric IDs ``child`` and ``cell``.

    The outcome is ``hit`` for any uplink, regardless of signal strength or age; ``miss`` for an empty list or status
    500; otherwise ``unresolved``. ``cell`` is the parent of the requested child, or null if the child ID is invalid.
    Uplink fields are parsed only if ``detailed`` is set; otherwise the uplinks are just counted.
    """
    status = col("status")
    child = col("child")
    uplink_count = array_size("uplinks")
    parsed_df = with_columns_evaluated_once(
        ensure_parallelism(responses_df, "child_index", "fetched_at"),
        child=cells.hex_to_long("child_index"),
        uplinks=when(
            status == STATUS_OK,
            parse_uplinks(
                col("body"), UPLINK_SCHEMA if detailed else _COUNT_ONLY_SCHEMA
            ),
        ),
    )
    outcome = (
        when(uplink_count > 0, "hit")
        .when((uplink_count == 0) | (status == STATUS_NO_DATA), "miss")
        .otherwise("unresolved")
    )
    cell = when(
        cells.is_valid(child, cells.PROBE_RESOLUTION),
        cells.ancestor(child, cells.RESOLUTION),
    )
    return parsed_df.withColumns(
        {"uplink_count": uplink_count, "outcome": outcome, "cell": cell}
    )
