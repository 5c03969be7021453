"""Simple, unoptimized reference implementations of planar geometry for validating the Spark jobs."""

import math
import re
from fractions import Fraction

import numpy as np

Point = tuple[float, float]


def parse_wkt(wkt: str | None) -> list[list[list[Point]]] | None:
    """Parse well-formed polygon WKT into a list of polygons, or return None if it is null, empty or truncated."""
    if not wkt or "(" not in wkt or wkt.count("(") != wkt.count(")"):
        return None
    return [
        [
            [tuple(map(float, pair.split())) for pair in ring.split(",")]
            for ring in re.findall(r"\(([^()]+)\)", polygon)
        ]
        for polygon in re.findall(r"\((?:[\s,]*\([^()]+\))+\s*\)", wkt)
    ]


def spell(polygons: list) -> str:
    rings = (
        [", ".join(f"{x!r} {y!r}" for x, y in ring) for ring in polygon]
        for polygon in polygons
    )
    return (
        "MULTIPOLYGON ("
        + ", ".join("((" + "), (".join(polygon) + "))" for polygon in rings)
        + ")"
    )


def box(west: float, south: float, east: float, north: float) -> list[Point]:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def closed_rings(polygons: list) -> list[list[Point]]:
    rings = (
        [tuple(vertex) for vertex in ring] for polygon in polygons for ring in polygon
    )
    return [ring if ring[0] == ring[-1] else [*ring, ring[0]] for ring in rings]


def signed_area(ring: list[Point]) -> float:
    x0, y0 = ring[0]
    return (
        sum(
            (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)
            for (x1, y1), (x2, y2) in zip(ring, ring[1:])
        )
        / 2
    )


def locate_point(point: Point, polygons: list) -> str:
    """Classify a point as ``inside``, ``outside`` or ``on`` the boundary by the even-odd rule, in exact arithmetic."""
    inside = False
    for ring in closed_rings(polygons):
        for start, end in zip(ring, ring[1:]):
            if min(start[1], end[1]) <= point[1] <= max(start[1], end[1]):
                x, y, x1, y1, x2, y2 = map(Fraction, (*point, *start, *end))
                if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(
                    x1, x2
                ) <= x <= max(x1, x2):
                    return "on"
                if (y1 > y) != (y2 > y) and x < x1 + (y - y1) / (y2 - y1) * (x2 - x1):
                    inside = not inside
    return "inside" if inside else "outside"


def even_odd_area(polygons: list) -> float:
    """Compute the even-odd area of arbitrary polygons by slab decomposition at every vertex and edge intersection."""
    edges = np.array(
        [
            (*p, *q)
            for ring in closed_rings(polygons)
            for p, q in zip(ring, ring[1:])
            if p[1] != q[1]
        ],
        float,
    )
    if not len(edges):
        return 0.0
    x1, y1, x2, y2 = (edges - np.tile(edges[0, :2], 2)).T
    slope = (x2 - x1) / (y2 - y1)
    y_min = np.minimum(y1, y2)
    y_max = np.maximum(y1, y2)
    x0 = x1 - slope * y1
    levels = {*y_min, *y_max}
    for i in range(len(edges)):
        candidates = (y_min < y_max[i]) & (y_max > y_min[i]) & (slope != slope[i])
        y = (x0[candidates] - x0[i]) / (slope[i] - slope[candidates])
        levels.update(y[(y_min[i] < y) & (y < y_max[i])])
    levels, area = sorted(levels), 0.0
    for bottom, top in zip(levels, levels[1:]):
        xs = np.sort(
            (x0 + slope * (bottom + top) / 2)[(y_min <= bottom) & (y_max >= top)]
        )
        area += (top - bottom) * (xs[1::2] - xs[::2]).sum()
    return area


def distance_to_segment(point: Point, start: Point, end: Point) -> float:
    (px, py), (dx, dy) = ((p[0] - start[0], p[1] - start[1]) for p in (point, end))
    t = (
        min(1.0, max(0.0, (px * dx + py * dy) / (dx * dx + dy * dy)))
        if start != end
        else 0.0
    )
    return math.hypot(px - t * dx, py - t * dy)


def douglas_peucker_count(line: list[Point], tolerance: float) -> int:
    vertex_count = min(len(line), 2)
    spans = [(0, len(line) - 1)]
    while spans:
        first, last = spans.pop()
        distances = [
            distance_to_segment(point, line[first], line[last])
            for point in line[first + 1 : last]
        ]
        if distances and max(distances) > tolerance:
            split = first + 1 + distances.index(max(distances))
            vertex_count = vertex_count + 1
            spans = [*spans, (first, split), (split, last)]
    return vertex_count


def assert_simplified(original: list, simplified: list, tolerance: float) -> None:
    """Assert that each simplified ring is a subsequence of the original and stays within the tolerance.

    The total vertex count may only slightly exceed that of standard Douglas-Peucker simplification.
    """
    assert list(map(len, original)) == list(map(len, simplified))
    max_vertices = 0
    for ring, simplified_ring in zip(
        closed_rings(original),
        (ring for polygon in simplified for ring in polygon),
        strict=True,
    ):
        assert (simplified_ring[0], simplified_ring[-1]) == (ring[0], ring[-1]) and len(
            simplified_ring
        ) >= min(4, len(ring))
        reachable = {0}
        for vertex in ring[1:]:
            edges = [i for i in reachable if i + 1 < len(simplified_ring)]
            reachable = {i + 1 for i in edges if simplified_ring[i + 1] == vertex}
            reachable |= {
                i
                for i in edges
                if distance_to_segment(
                    vertex, simplified_ring[i], simplified_ring[i + 1]
                )
                <= tolerance
            }
        assert len(simplified_ring) - 1 in reachable
        max_vertices += 2 + 1.1 * max(4, douglas_peucker_count(ring, tolerance))
    assert sum(len(ring) for polygon in simplified for ring in polygon) <= max_vertices


def project_point(point: Point, crs: str) -> Point:
    """Project a (longitude, latitude) point to the given CRS using the standard forward formulas."""
    lon, lat = map(math.radians, point)
    radius, flattening = 6378137, 1 / 298.257222101
    if crs == "EPSG:3857":
        return radius * lon, radius * math.log(math.tan(math.pi / 4 + lat / 2))
    if crs != "EPSG:3347":
        return tuple(point)
    e = math.sqrt(flattening * (2 - flattening))

    def m(angle):
        return math.cos(angle) / math.sqrt(1 - (e * math.sin(angle)) ** 2)

    def t(angle):
        return math.tan(math.pi / 4 - angle / 2) / (
            (1 - e * math.sin(angle)) / (1 + e * math.sin(angle))
        ) ** (e / 2)

    lat_1, lat_2, lat_0, lon_0 = map(
        math.radians, (49, 77, 63.390675, -91.86666666666666)
    )
    n = math.log(m(lat_1) / m(lat_2)) / math.log(t(lat_1) / t(lat_2))
    rho, rho0 = (
        radius * m(lat_1) / n * (t(angle) / t(lat_1)) ** n for angle in (lat, lat_0)
    )
    return 6200000 + rho * math.sin(n * (lon - lon_0)), 3000000 + rho0 - rho * math.cos(
        n * (lon - lon_0)
    )


def project_polygons(polygons: list, crs: str) -> list:
    return [
        [[project_point(vertex, crs) for vertex in ring] for ring in polygon]
        for polygon in polygons
    ]
