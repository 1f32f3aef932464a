"""Bitmask helpers for small sets, such as the minutes of an hour or the hours of a day."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.functions.columns import ColumnOrName, as_column


def bit_mask(position: ColumnOrName) -> Column:
    """Return a mask with only the bit at ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), as_column(position))


def block_index(number: ColumnOrName) -> Column:
    """Return the index of the block of 64 consecutive integers that contains ``number``."""
    return F.shiftright(number, 6)


def block_bit_mask(number: ColumnOrName) -> Column:
    """Return the single-bit mask for ``number`` within its 64-bit block."""
    return bit_mask(as_column(number).bitwiseAND(63))


def has_bit(mask: ColumnOrName, position: ColumnOrName) -> Column:
    return F.bit_get(mask, position) == 1


def set_bit_positions(mask: ColumnOrName, width: int) -> Column:
    """Return the positions of the set bits among the lowest ``width`` bits, in ascending order."""
    return F.filter(
        F.sequence(F.lit(0), F.lit(width - 1)), lambda position: has_bit(mask, position)
    )


def run_start_positions(mask: ColumnOrName, width: int) -> Column:
    """Return the start position of each run of consecutive set bits."""
    return set_bit_positions(
        as_column(mask).bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1))), width
    )


def run_length(mask: ColumnOrName, start: ColumnOrName) -> Column:
    """Count the consecutive set bits from ``start``. Adding 1 there flips exactly those bits and the next one."""
    shifted = F.call_function("shiftright", as_column(mask), as_column(start))
    return F.bit_count(shifted.bitwiseXOR(shifted + 1)) - 1
