"""Bit arithmetic on signed 64-bit words, written so ANSI mode never sees an overflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64
ALL_ONES = -1  # a word with all 64 bits set


def lit_long(value: int) -> Column:
    return F.lit(value).cast("long")


def _amount(n) -> Column:
    return n if isinstance(n, Column) else F.lit(n)


def shl(word: Column, n) -> Column:
    """``word << n``; the shift count may be a column."""
    return F.call_function("shiftleft", word, _amount(n))


def shr(word: Column, n) -> Column:
    """Arithmetic ``word >> n``; the shift count may be a column."""
    return F.call_function("shiftright", word, _amount(n))


def shru(word: Column, n) -> Column:
    """Logical ``word >>> n``; the shift count may be a column."""
    return F.call_function("shiftrightunsigned", word, _amount(n))


def word_index(pos: Column) -> Column:
    """Index of the 64-bit word holding position ``pos`` (pos div 64 for pos >= 0)."""
    return shr(pos, 6)


def bit_index(pos: Column) -> Column:
    """Bit of ``pos`` inside its word (pos mod 64 for pos >= 0)."""
    return (pos.bitwiseAND(lit_long(63))).cast("int")


def single_bit(bit: Column) -> Column:
    """A word with only ``bit`` set; bit 63 gives a negative word."""
    return shl(lit_long(1), bit)


def bits_from(bit: Column) -> Column:
    """A word with bits ``bit`` to 63 set."""
    return shl(lit_long(ALL_ONES), bit)


def bits_through(bit: Column) -> Column:
    """A word with bits 0 to ``bit`` set."""
    return shru(lit_long(ALL_ONES), F.lit(63) - bit)


def bits_between(lo: Column, hi: Column) -> Column:
    """A word with bits ``lo`` to ``hi`` (inclusive) set."""
    return bits_from(lo).bitwiseAND(bits_through(hi))


def has_bit(word: Column, bit: Column) -> Column:
    return shr(word, bit).bitwiseAND(lit_long(1)) == 1


def invert(word: Column) -> Column:
    return F.bitwise_not(word)


def highest_bit(word: Column) -> Column:
    """Index of the highest set bit of a non-zero word."""
    return (F.length(F.bin(word)) - 1).cast("int")


def member_positions(word_idx: Column, word: Column) -> Column:
    """Array of the positions a word holds, ascending."""
    bits = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: has_bit(word, i))
    return F.transform(bits, lambda i: word_idx * 64 + i)
