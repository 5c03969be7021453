"""Build valid polygons from edges that intersect only at endpoints. Edges are undirected ``(x1, y1, x2, y2)`` rows."""

from collections.abc import Iterator

import numpy as np

from cellreach.functions.batches import Polygons, lengths_to_offsets


def _has_odd_crossings(start: np.ndarray, end: np.ndarray, point: np.ndarray) -> bool:
    """Return whether a ray cast east from the point crosses an odd number of edges."""
    spans_ray = (start[:, 1] > point[1]) != (end[:, 1] > point[1])
    (x1, y1), (x2, y2) = (start[spans_ray] - point).T, (end[spans_ray] - point).T
    return np.count_nonzero((x1 * y2 > x2 * y1) == (y2 > y1)) % 2 == 1


def _doubled_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return x[:-1] @ y[1:] - x[1:] @ y[:-1]


def _split_simple_loops(walk: list[int]) -> Iterator[list[int]]:
    """Split a closed walk into closed loops with no repeated vertices."""
    path, path_index = [], {}
    for vertex in [*walk, walk[0]]:
        if vertex in path_index:
            loop = path[path_index[vertex] :]
            del path[path_index[vertex] :]
            for visited in loop:
                del path_index[visited]
            yield [*loop, vertex]
        path_index[vertex] = len(path)
        path.append(vertex)


def trace_rings(edges: np.ndarray) -> list[np.ndarray]:
    """Return the closed, simple rings bounding the area that the edges enclose under the even-odd rule.

    Each edge is traversed in both directions, always taking the sharpest left turn, which traces the face on the
    left. Where rings touch, keeping only the walks around interior faces gives every polygon a connected interior.
    """
    complex_vertices, origin = np.unique(
        np.ascontiguousarray(edges).view(complex).ravel(), return_inverse=True
    )
    vertices = complex_vertices.view(float).reshape(-1, 2)
    twin = np.arange(len(origin)) ^ 1
    by_angle = np.lexsort(
        (np.angle(complex_vertices[origin[twin]] - complex_vertices[origin]), origin)
    )
    degree = np.bincount(origin)
    offsets = lengths_to_offsets(degree)[origin[by_angle]]
    clockwise = np.empty_like(by_angle)
    clockwise[by_angle] = by_angle[
        offsets + (np.arange(len(by_angle)) - offsets - 1) % degree[origin[by_angle]]
    ]
    next_half_edge = dict(enumerate(clockwise[twin].tolist()))

    rings = []
    for start in range(len(origin)):
        walk, half_edge = [], start
        while half_edge in next_half_edge:
            walk.append(half_edge)
            half_edge = next_half_edge.pop(half_edge)
        if not walk:
            continue
        if degree[origin[walk]].max() == 2:
            # An isolated ring is traversed once in each direction, so keep just one of the two walks.
            keep = start % 2 == 0
        else:
            dy = vertices[origin[twin[walk]], 1] - vertices[origin[walk], 1]
            max_dy_index = np.argmax(abs(dy))
            other_edges = np.delete(edges, walk[max_dy_index] // 2, axis=0)
            midpoint = edges[walk[max_dy_index] // 2].reshape(2, 2).mean(axis=0)
            keep = _has_odd_crossings(
                other_edges[:, :2], other_edges[:, 2:], midpoint
            ) == (dy[max_dy_index] < 0)
        if keep:
            rings += [
                vertices[loop] for loop in _split_simple_loops(origin[walk].tolist())
            ]
    return rings


def rings_to_polygons(rings: list[np.ndarray]) -> Polygons:
    """Group closed, non-crossing rings into polygons: a counter-clockwise shell followed by its clockwise holes."""
    areas = np.array([_doubled_area(ring) for ring in rings])
    bbox_min, bbox_max = (
        np.array([bound(ring, axis=0) for ring in rings]) for bound in (np.min, np.max)
    )
    shells, holes = {}, []
    for i, ring in enumerate(rings):
        point = (ring[0] + ring[1]) / 2
        candidates = np.flatnonzero(
            ((bbox_min <= point) & (point <= bbox_max)).all(axis=1)
        )
        enclosing = [
            j
            for j in candidates
            if j != i and _has_odd_crossings(rings[j][:-1], rings[j][1:], point)
        ]
        if len(enclosing) % 2 == 0:
            shells[i] = [ring if areas[i] > 0 else ring[::-1]]
        else:
            holes.append((ring if areas[i] < 0 else ring[::-1], enclosing))
    for hole, enclosing in holes:
        for j in sorted(shells.keys() & enclosing, key=lambda j: abs(areas[j]))[:1]:
            shells[j].append(hole)
    return list(shells.values())
