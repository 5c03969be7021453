"""Convert Arrow geometry batches to and from flat NumPy arrays for helpers that run on executors."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Polygons = list[list[np.ndarray]]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all positions in the given ranges and the range index of each position."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
        range_indices,
    )


def to_list_array(
    values: pa.Array, offsets: np.ndarray, null_mask: np.ndarray | None = None
) -> pa.Array:
    """Build an Arrow list array from values, offsets and an optional null mask."""
    arrow_mask = None if null_mask is None else pa.array(null_mask, pa.bool_())
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=arrow_mask
    )


class ShapeBatch(NamedTuple):
    """A geometry batch stored as a flat vertex array, ring, polygon and geometry offsets, and a null mask."""

    points: np.ndarray
    rings: np.ndarray
    pieces: np.ndarray
    shapes: np.ndarray
    missing: np.ndarray

    @classmethod
    def from_arrow(cls, geometries: pa.Array) -> "ShapeBatch":
        """Flatten an Arrow geometry column into a batch."""
        offsets_by_level, values = [], geometries
        for _ in range(3):
            offsets_by_level.append(
                lengths_to_offsets(values.value_lengths().fill_null(0).to_numpy())
            )
            values = values.flatten()
        points = values.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
        return cls(
            points,
            *reversed(offsets_by_level),
            geometries.is_null().to_numpy(zero_copy_only=False)
        )

    @classmethod
    def from_lists(cls, geometries: Sequence[Polygons | None]) -> "ShapeBatch":
        """Flatten geometries given as lists of polygons, each a list of ``(n, 2)`` ring arrays."""
        polygons = [polygon for geometry in geometries for polygon in geometry or ()]
        rings = [ring for polygon in polygons for ring in polygon]
        return cls(
            np.concatenate([np.empty((0, 2)), *rings]),
            lengths_to_offsets([len(ring) for ring in rings]),
            lengths_to_offsets([len(polygon) for polygon in polygons]),
            lengths_to_offsets([len(geometry or ()) for geometry in geometries]),
            np.array([geometry is None for geometry in geometries], bool),
        )

    def shape_of_ring(self) -> np.ndarray:
        """Return the index of the geometry that each ring belongs to."""
        return np.repeat(
            np.arange(len(self.missing)), np.diff(self.pieces[self.shapes])
        )

    def runs(self, max_vertices: int) -> Iterator[slice]:
        """Yield slices of geometries with at most ``max_vertices`` in total. A larger geometry gets its own slice."""
        vertex_offsets = self.rings[self.pieces[self.shapes]]
        start = 0
        while start < len(self.missing):
            stop = max(
                int(
                    np.searchsorted(
                        vertex_offsets,
                        vertex_offsets[start] + max_vertices,
                        side="right",
                    )
                )
                - 1,
                start + 1,
            )
            yield slice(start, stop)
            start = stop

    def to_arrow(self) -> pa.Array:
        """Convert the batch to an Arrow geometry column."""
        vertices = to_list_array(
            pa.array(self.points.ravel()), np.arange(0, self.points.size + 1, 2)
        )
        return to_list_array(
            to_list_array(to_list_array(vertices, self.rings), self.pieces),
            self.shapes,
            self.missing,
        )
