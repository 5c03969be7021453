"""Bitwise operations on H3 cell ids.

An id encodes a mode, a resolution, a base cell and fifteen 3-bit digits, with digits beyond the resolution set to 7.
Tables store ids as 15 lowercase hex digits; these functions operate on the long returned by :func:`hex_to_long`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    conv,
    lit,
    lower,
    rlike,
    sequence,
    shiftright,
    when,
)

RESOLUTION = 8
PROBE_RESOLUTION = RESOLUTION + 1
BASE_CELLS = 122

# The base cells that are pentagons.
PENTAGONS = (4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117)

RESOLUTION_SHIFT = 52
BASE_CELL_SHIFT = 45
_CELL_MODE = 1 << 59


def digit_shift(resolution: int) -> int:
    """Return the bit offset of the digit for the given resolution."""
    return BASE_CELL_SHIFT - 3 * resolution


def id_template(resolution: int) -> int:
    """Return the bits shared by all cell ids at the given resolution."""
    return (
        _CELL_MODE | resolution << RESOLUTION_SHIFT | (1 << digit_shift(resolution)) - 1
    )


def _index_mask(resolution: int) -> int:
    """Return a bit mask for the base cell and the digits used at the given resolution."""
    return (1 << RESOLUTION_SHIFT) - (1 << digit_shift(resolution))


def _extract_bits(cell: Column, shift: int, width: int) -> Column:
    return shiftright(cell, shift).bitwiseAND((1 << width) - 1)


def hex_to_long(hex_id: Column | str) -> Column:
    """Parse a hex cell id as a long. Return null unless it is exactly 15 lowercase hex digits."""
    return when(
        rlike(hex_id, lit(r"\A[0-9a-f]{15}\z")), conv(hex_id, 16, 10).cast("long")
    )


def long_to_hex(cell: Column | str) -> Column:
    """Format a cell id as a lowercase hex string."""
    return lower(F.hex(cell))


def get_digit(cell: Column, resolution: int) -> Column:
    """Return the digit identifying a cell's ancestor at ``resolution`` among its siblings; 0 is the centre."""
    return _extract_bits(cell, digit_shift(resolution), 3).cast("int")


def is_valid(cell: Column, resolution: int = RESOLUTION) -> Column:
    """Return whether a long is a valid cell id at the given resolution. Never returns null."""
    base_cell = _extract_bits(cell, BASE_CELL_SHIFT, 7)
    digits = _extract_bits(cell, digit_shift(resolution), 3 * resolution)
    low_bit_mask = int("1" * resolution or "0", 8)
    invalid_digits = (
        digits.bitwiseAND(shiftright(digits, 1))
        .bitwiseAND(shiftright(digits, 2))
        .bitwiseAND(low_bit_mask)
    )
    # The first non-zero digit is 1 if and only if the highest set bit is the low bit of its digit.
    has_leading_one = digits.bitwiseAND(low_bit_mask) > digits.bitwiseAND(~low_bit_mask)
    return (
        cell.isNotNull()
        & (cell.bitwiseAND(~_index_mask(resolution)) == id_template(resolution))
        & (base_cell < BASE_CELLS)
        & (invalid_digits == 0)
        & ~(base_cell.isin(*PENTAGONS) & has_leading_one)
    )


def is_pentagon(cell: Column, resolution: int = RESOLUTION) -> Column:
    """Return whether a cell at the given resolution is a pentagon, which has no child with digit 1."""
    is_central = _extract_bits(cell, digit_shift(resolution), 3 * resolution) == 0
    return is_central & _extract_bits(cell, BASE_CELL_SHIFT, 7).isin(*PENTAGONS)


def ancestor(cell: Column, resolution: int) -> Column:
    """Return a cell's ancestor at the given coarser resolution."""
    return cell.bitwiseAND(_index_mask(resolution)).bitwiseOR(id_template(resolution))


def get_children(cell: Column, resolution: int = RESOLUTION) -> Column:
    """Return an array of a cell's seven children (six for a pentagon), with the centre child first."""
    centre_child = cell.bitwiseAND(_index_mask(resolution)).bitwiseOR(
        id_template(resolution + 1)
    )
    step = 1 << digit_shift(resolution + 1)
    children = sequence(centre_child, centre_child + 6 * step, lit(step).cast("long"))
    return when(
        is_pentagon(cell, resolution), array_remove(children, centre_child + step)
    ).otherwise(children)
