"""Digest and bucket expressions shared by the puzzle, Bloom and payload operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default Bloom filter size in bits: 20 MiB of bits.
DEFAULT_BLOOM_BITS = 167_772_160


def sha256_hex(value: Column) -> Column:
    """Lower-case hex SHA-256 of a string's UTF-8 bytes, or of binary bytes as they are."""
    return F.sha2(value, 256)


def md5_bucket(key_text: Column, num_bits: int) -> Column:
    """Bucket of a key: the first 15 hex digits of its MD5 as an integer, modulo ``num_bits``.

    Fifteen hex digits stay below 2**60, so the value fits a signed long and the
    result is the same in any engine that offers md5 and hex parsing.
    """
    head = F.conv(F.substring(F.md5(key_text), 1, 15), 16, 10).cast("long")
    return F.pmod(head, F.lit(num_bits).cast("long"))


def member_key(set_id: Column, pos: Column) -> Column:
    """Key text of a membership row: ``set_id:pos`` with pos in decimal."""
    return F.concat(set_id, F.lit(":"), pos.cast("string"))
