"""Integer bitsets stored as 64-bit words, which shrink dense ranges 64x before a shuffle."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, shiftright

WORD_BITS = 64


def word_index(number: Column) -> Column:
    """Return the index of the bitset word containing the integer."""
    return shiftright(number, 6)


def bit_mask(number: Column) -> Column:
    """Return a single-bit mask at the offset given by the integer's lowest six bits."""
    bit_offset = number.bitwiseAND(WORD_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_offset)
