"""Feature ranges accepted by the feature file readers, and the layer type returned by the binary format readers."""

from dataclasses import dataclass

from cellreach.functions.batches import Polygons

ALL_FEATURES = range(2**62)


def feature_range(start: int, num_rows: int) -> range:
    """Return the range of ``num_rows`` feature numbers beginning at ``start``, or all features if ``num_rows`` is 0."""
    if start < 0 or num_rows < 0:
        raise ValueError("start and rows cannot be negative")
    return range(start, start + num_rows) if num_rows else ALL_FEATURES


@dataclass(frozen=True)
class Layer:
    """The features of one file, in file order.

    ``field_types`` maps attribute names to Spark types. Each item in ``records`` has one string or None per attribute.
    """

    crs: str | None
    field_types: dict[str, str]
    records: list[list[str | None]]
    shapes: list[Polygons | None]
