"""Inverse map projections, based on Snyder, *Map Projections: A Working Manual* (1987)."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

METRES_PER_DEGREE = 111_320
EQUATORIAL_RADIUS = 6_378_137.0
GRS80_INVERSE_FLATTENING = 298.257222101


@dataclass(frozen=True)
class SphericalMercator:
    """The Web Mercator projection."""

    radius: float = EQUATORIAL_RADIUS

    def inverse_sql(self, ring: str) -> str:
        """Build SQL that converts an array of ``[x, y]`` in metres to ``[longitude, latitude]``."""
        radius = f"{self.radius!r}D"
        return f"transform({ring}, v -> array(degrees(v[0] / {radius}), degrees(atan(sinh(v[1] / {radius})))))"


@dataclass(frozen=True)
class LambertConic:
    """The Lambert conformal conic projection of an ellipsoid, with two northern standard parallels."""

    standard_parallel_1: float
    standard_parallel_2: float
    latitude_of_origin: float
    central_meridian: float
    false_easting: float
    false_northing: float
    radius: float = EQUATORIAL_RADIUS
    inverse_flattening: float = GRS80_INVERSE_FLATTENING

    def _cone(self) -> tuple[float, float, float]:
        """Return the cone constant and the projected distances from the apex to the equator and the origin."""
        e = math.sqrt(2 * self.inverse_flattening - 1) / self.inverse_flattening
        lat_1, lat_2, lat_origin = map(
            math.radians,
            (
                self.standard_parallel_1,
                self.standard_parallel_2,
                self.latitude_of_origin,
            ),
        )

        def parallel_radius(lat: float) -> float:
            return self.radius * math.cos(lat) / math.sqrt(1 - (e * math.sin(lat)) ** 2)

        def isometric_lat(lat: float) -> float:
            return math.atanh(math.sin(lat)) - e * math.atanh(e * math.sin(lat))

        cone_constant = math.log(parallel_radius(lat_1) / parallel_radius(lat_2)) / (
            isometric_lat(lat_2) - isometric_lat(lat_1)
        )
        rho_equator = (
            parallel_radius(lat_1)
            / cone_constant
            * math.exp(cone_constant * isometric_lat(lat_1))
        )
        return (
            cone_constant,
            rho_equator,
            rho_equator * math.exp(-cone_constant * isometric_lat(lat_origin)),
        )

    def _latitude_series(self) -> list[float]:
        """Return the sin(2x), sin(4x), ... coefficients for conformal to geodetic latitude (micrometre accuracy)."""
        n = 1 / (2 * self.inverse_flattening - 1)
        return [
            2 * n - 2 / 3 * n**2 - 2 * n**3 + 116 / 45 * n**4 + 26 / 45 * n**5,
            7 / 3 * n**2 - 8 / 5 * n**3 - 227 / 45 * n**4 + 2704 / 315 * n**5,
            56 / 15 * n**3 - 136 / 35 * n**4 - 1262 / 105 * n**5,
            4279 / 630 * n**4 - 332 / 35 * n**5,
            4174 / 315 * n**5,
        ]

    def inverse_sql(self, ring: str) -> str:
        """Build SQL that converts an array of ``[x, y]`` in metres to ``[longitude, latitude]``."""
        cone_constant, rho_equator, rho_origin = self._cone()
        dx = f"v[0] - {self.false_easting!r}D"
        dy = f"{self.false_northing + rho_origin!r}D - v[1]"
        series_sql = " + ".join(
            f"{c!r}D * sin({2 * k}D * p.chi)"
            for k, c in enumerate(self._latitude_series(), 1)
        )
        return f"""
            transform(
              transform({ring}, v -> struct(
                degrees(atan2({dx}, {dy})) / {cone_constant!r}D + {self.central_meridian!r}D AS lon,
                atan(sinh(ln({rho_equator!r}D / greatest(hypot({dx}, {dy}), 1e-9)) / {cone_constant!r}D)) AS chi)),
              p -> array(p.lon, degrees(p.chi + ({series_sql}))))"""


# Supported coordinate systems: geographic (degrees) and projected (Web Mercator, the Canadian census projection).
GEOGRAPHIC = ("EPSG:4326", "EPSG:7844")
PROJECTED = {
    "EPSG:3857": SphericalMercator(),
    "EPSG:3347": LambertConic(
        49.0, 77.0, 63.390675, -91.86666666666666, 6_200_000.0, 3_000_000.0
    ),
}
# Source files may declare NAD83 or ETRS89 geographic coordinates, which are within 1-2 metres of EPSG:4326.
WGS84_COMPATIBLE = ("EPSG:4269", "EPSG:4258")


def is_supported(crs_col: str) -> Column:
    """Return whether :func:`to_lon_lat` supports the CRS named in ``crs_col``. Never returns null."""
    return col(crs_col).isNotNull() & col(crs_col).isin(*GEOGRAPHIC, *PROJECTED)


def metres_per_unit(crs_col: str) -> Column:
    """Return the length of one coordinate unit in metres. Degrees use the same factor on both axes."""
    return when(col(crs_col).isin(*PROJECTED), 1).otherwise(METRES_PER_DEGREE)


def to_lon_lat(geometry_col: str, crs_col: str) -> Column:
    """Reproject each vertex to longitude/latitude without a datum shift. Return null for an unsupported CRS."""
    reprojected = when(col(crs_col).isin(*GEOGRAPHIC), col(geometry_col))
    for crs, projection in PROJECTED.items():
        geometry_sql = f"transform({geometry_col}, piece -> transform(piece, ring -> {projection.inverse_sql('ring')}))"
        reprojected = reprojected.when(col(crs_col) == crs, expr(geometry_sql))
    return reprojected
