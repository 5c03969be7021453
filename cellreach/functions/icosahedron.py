"""Lookup tables for converting between H3 ids and coordinates, derived from the published H3 constants.

H3 defines a hexagonal lattice on each face of an icosahedron and projects it outward onto the sphere. A lattice
point is ``a + b * OMEGA`` in the complex plane. Two resolution steps scale the lattice by exactly 7, so a digit
pair maps to a residue of ``(a, b)`` modulo 7. :mod:`cellreach.operators.grid` implements this arithmetic in SQL.
"""

import itertools
from dataclasses import dataclass
from functools import cache

import numpy as np

# For each face of the H3 icosahedron: centre latitude, centre longitude and first-axis azimuth, in radians.
FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)

# Home face of each H3 base cell, which defines the axes for its digits. Base cells are numbered north to south.
HOME_FACES = """
     1  2  1  2  0  1  1  2  0  2  1  1  3  3 11  4  0  6  0  2
     7  2  0  6 10  6  3 11  4  3  0  4  5  0  7 11  7 10 12  6
     7  4  3  3  4  6 11  8  5 14  5 12 10  4 12  7 11 10 13 10
    11  9  8  6  8  9 14  5 16  8  5 12  7 12 10  9 13 16 15 15
    16 14 13  5  8 14  9 14 17 12 16 17 15 16  9 15 13  8 13 17
    19 14 19 17 13 17 16  9 15 15 18 18 19 17 19 18 18 19 19 18
    19 18
"""

# Direction of each digit from the centre child, in 60-degree counter-clockwise rotations from the first axis.
DIGIT_DIRECTIONS = {1: 4, 2: 2, 3: 3, 4: 0, 5: 5, 6: 1}
# A pentagon's five leading digits, counter-clockwise from the one that points into its home face.
PENTAGON_DIGITS = (3, 5, 4, 6, 2)

SIXTH_TURN = np.exp(1j * np.pi / 3)
OMEGA = SIXTH_TURN**2
# Distance between base cells on a face tangent to the unit sphere. Also the distance from its centre to its edges.
BASE_SPACING = (3 - 5**0.5) / 2
EDGE_NORMALS = tuple(complex(SIXTH_TURN**k) for k in (1, 3, 5))
# Cosine and sine of the angle between the normals of adjacent faces.
FOLD_COS, FOLD_SIN = 5**0.5 / 3, 2 / 3
# Base cells that overlap a face have coordinates from -2 to 2 on that face.
BASE_RANGE = range(-2, 3)


@dataclass(frozen=True)
class GridTables:
    """Flat lookup tables for H3 indexing.

    ``lead`` is an id's first non-zero digit, ``pair`` is two digits encoded as ``8 * first + second``, and
    ``turns`` is a number of 60-degree counter-clockwise rotations.
    """

    axes: np.ndarray
    """By face: the unit vectors of its centre, its first axis, and the axis at right angles to that."""
    owns_edge: np.ndarray
    """By face and edge: whether lattice points on the edge count for this face. The more northern face has them."""
    pair_offsets: np.ndarray
    """By pair: the ``(a, b)`` that it adds."""
    residue_pairs: np.ndarray
    """By ``7 * (a mod 7) + b mod 7``: the pair that leaves this remainder."""
    turned_pairs: np.ndarray
    """By ``64 * turns + pair``: the pair after that many sixths of a turn."""
    origins: np.ndarray
    """By ``7 * base cell + lead``: a ``(face, a, b, turns)`` that puts the cell at most one edge from that face."""
    bases: np.ndarray
    """By face, ``a + 2``, ``b + 2`` and lead: the ``(base cell, turns)`` that undo ``origins``."""


def _digit_offset(digit: int) -> complex:
    return SIXTH_TURN ** DIGIT_DIRECTIONS[digit] if digit in DIGIT_DIRECTIONS else 0j


def _rotate_digit(digit: int, turns: int) -> int:
    return min(
        range(7),
        key=lambda candidate: abs(
            _digit_offset(candidate) - _digit_offset(digit) * SIXTH_TURN**turns
        ),
    )


def _count_rotations(start: complex, end: complex) -> int:
    return round(np.angle(end * np.conj(start)) * 3 / np.pi) % 6 if start and end else 0


def _to_lattice_coordinates(point: complex) -> tuple[int, int]:
    b = point.imag / OMEGA.imag
    return round(point.real + b / 2), round(b)


def _compute_face_axes() -> np.ndarray:
    lat, lon, azimuth = np.array(FACES).T
    centre = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )
    east = np.stack([-np.sin(lon), np.cos(lon), np.zeros_like(lon)], axis=1)
    first_axis = (
        np.cos(azimuth)[:, None] * np.cross(centre, east)
        + np.sin(azimuth)[:, None] * east
    )
    return np.stack([centre, first_axis, np.cross(centre, first_axis)], axis=1)


def _project_to_sphere(face_axes: np.ndarray, point: complex) -> np.ndarray:
    """Project a face point, in units of base cell spacing, onto the unit sphere.

    A point beyond an edge is first folded onto the adjacent face.
    """
    overages = [
        max((point * normal.conjugate()).real - 1, 0) for normal in EDGE_NORMALS
    ]
    in_plane = point - (1 - FOLD_COS) * sum(
        overage * normal for overage, normal in zip(overages, EDGE_NORMALS)
    )
    vector = (
        1 / BASE_SPACING - FOLD_SIN * sum(overages),
        in_plane.real,
        in_plane.imag,
    ) @ face_axes
    return vector / (vector @ vector) ** 0.5


def _locate_base_cells(axes: np.ndarray) -> list[dict[int, complex]]:
    """Return each base cell's centre keyed by face. A centre lies on one face, two at an edge or five at a vertex."""
    centres_by_z: dict[float, dict[int, complex]] = {}
    for face, a, b in itertools.product(range(len(axes)), BASE_RANGE, BASE_RANGE):
        if max(a + b, b - 2 * a, a - 2 * b) <= 2:
            z = _project_to_sphere(axes[face], a + b * OMEGA)[2]
            centres_by_z.setdefault(round(z, 7), {})[face] = a + b * OMEGA
    return [centres_by_z[z] for z in sorted(centres_by_z, reverse=True)]


def _get_origin(
    axes: np.ndarray, centres: dict[int, complex], home_face: int, leading_digit: int
) -> tuple[int, complex, int]:
    if len(centres) < 5 or leading_digit not in PENTAGON_DIGITS:
        return home_face, centres[home_face], 0
    vertex = _project_to_sphere(axes[home_face], centres[home_face])
    left_axis = np.cross(vertex, axes[home_face, 0])
    forward_axis = np.cross(left_axis, vertex)
    angle_from_home = np.arctan2(
        axes[:, 0] @ left_axis, axes[:, 0] @ forward_axis
    ).round(6) % (2 * np.pi)
    face = sorted(centres, key=lambda face: angle_from_home[face])[
        PENTAGON_DIGITS.index(leading_digit)
    ]
    return (
        face,
        centres[face],
        _count_rotations(_digit_offset(leading_digit), -centres[face]),
    )


@cache
def grid_tables() -> GridTables:
    """Build the lookup tables. The result is cached per process."""
    axes = _compute_face_axes()
    origins = [
        _get_origin(axes, centres, int(home_face), leading_digit)
        for centres, home_face in zip(
            _locate_base_cells(axes), HOME_FACES.split(), strict=True
        )
        for leading_digit in range(7)
    ]

    # On any face, a small offset from a base cell matches the reference point of exactly one of its leading digits.
    reference_points = np.array(
        [
            _project_to_sphere(
                axes[face], centre + _digit_offset(index % 7) * SIXTH_TURN**turns / 10
            )
            for index, (face, centre, turns) in enumerate(origins)
        ]
    )
    reference_points[
        [
            index
            for index, (_, centre, _) in enumerate(origins)
            if index % 7 == 1 and abs(centre) > 1.9
        ]
    ] = 0
    bases = []
    for face, a, b, leading_digit in itertools.product(
        range(len(axes)), BASE_RANGE, BASE_RANGE, range(7)
    ):
        sample_point = _project_to_sphere(
            axes[face], a + b * OMEGA + _digit_offset(leading_digit) / 10
        )
        base_cell, canonical_digit = divmod(
            int(np.argmax(reference_points @ sample_point)), 7
        )
        bases.append(
            (
                base_cell,
                _count_rotations(
                    _digit_offset(leading_digit), _digit_offset(canonical_digit)
                ),
            )
        )

    pairs = [divmod(pair, 8) for pair in range(64)]
    offsets = [
        _to_lattice_coordinates(
            (3 + OMEGA) * _digit_offset(first) + _digit_offset(second)
        )
        for first, second in pairs
    ]
    pair_by_residue = {
        7 * (a % 7) + b % 7: pair
        for pair, (a, b) in enumerate(offsets)
        if 7 not in pairs[pair]
    }
    return GridTables(
        axes=axes,
        owns_edge=np.array(
            [
                [
                    face[0, 2] > _project_to_sphere(face, 2 * normal)[2]
                    for normal in EDGE_NORMALS
                ]
                for face in axes
            ]
        ),
        pair_offsets=np.array(offsets),
        residue_pairs=np.array([pair_by_residue[residue] for residue in range(49)]),
        turned_pairs=np.array(
            [
                8 * _rotate_digit(x, turns) + _rotate_digit(y, turns)
                for turns in range(6)
                for x, y in pairs
            ]
        ),
        origins=np.array(
            [
                (face, *_to_lattice_coordinates(centre), turns)
                for face, centre, turns in origins
            ]
        ),
        bases=np.array(bases),
    )
