"""Bitmap helpers that store integer sets in 64-bit blocks, which is compact for dense ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def block_index(value: Column) -> Column:
    return F.shiftright(value, 6)


def bit_mask(value: Column) -> Column:
    """Return the single-bit mask for ``value`` within its block."""
    return _shift_left(F.lit(1).cast("bigint"), value.bitwiseAND(63))


def has_bit(bits: Column, value: Column) -> Column:
    return bits.bitwiseAND(bit_mask(value)) != 0


def bit_rank(bits: Column, value: Column) -> Column:
    """Count the set bits in a block, up to and including the bit for ``value``."""
    return F.bit_count(_shift_left(bits, 63 - value.bitwiseAND(63)))


def _shift_left(bits: Column, num_bits: Column) -> Column:
    return F.call_function("shiftleft", bits, num_bits.cast("int"))
