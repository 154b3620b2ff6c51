"""Single-hash Bloom filters stored as word tables.

A filter of ``num_bits`` bits sets, for each key, the bucket given by
:func:`sievekit.functions.hashing.md5_bucket`. It is stored like a bit set: one row
per non-zero 64-bit word, ``(word_idx, word)``, optionally per group. With one hash
it has no false negatives, and after ``k`` distinct keys its false-positive rate is
about ``1 - exp(-k / num_bits)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import bits as B
from ..functions.hashing import DEFAULT_BLOOM_BITS, md5_bucket

# A filter is shipped to every task only when its word table cannot exceed this
# many rows (16 bytes each); the bound follows from the filter size alone.
BROADCAST_MAX_WORDS = 4_000_000


@dataclass(frozen=True)
class BloomTable:
    """A filter's words (``[group...,] word_idx, word``) and its size in bits."""

    words: DataFrame
    num_bits: int
    by: tuple[str, ...] = ()


def bucket_words(df: DataFrame, bucket: Column, by: tuple[str, ...] = ()) -> DataFrame:
    """OR the buckets of ``df`` into words per group."""
    return df.select(*by, bucket.alias("_b")).groupBy(
        *by, B.word_index(F.col("_b")).alias("word_idx")).agg(
        F.bit_or(B.single_bit(B.bit_index(F.col("_b")))).alias("word"))


def build_bloom(df: DataFrame, key: Column, num_bits: int = DEFAULT_BLOOM_BITS,
                by: tuple[str, ...] | list[str] = ()) -> BloomTable:
    """Build one filter over ``key`` (a text column), or one per ``by`` group."""
    by = tuple(by)
    keyed = df.select(*by, key.alias("_key")).where(F.col("_key").isNotNull())
    return BloomTable(bucket_words(keyed, md5_bucket(F.col("_key"), num_bits), by), num_bits, by)


def merge_blooms(*filters: BloomTable) -> BloomTable:
    """OR filters of one size together; filters of different sizes are refused."""
    if not filters:
        raise ValueError("no filter to merge")
    sizes = {f.num_bits for f in filters}
    if len(sizes) != 1:
        raise ValueError(f"cannot merge Bloom filters of different sizes: {sorted(sizes)}")
    by = filters[0].by
    if any(f.by != by for f in filters):
        raise ValueError("cannot merge filters grouped by different columns")
    union = filters[0].words
    for f in filters[1:]:
        union = union.unionByName(f.words)
    merged = union.groupBy(*by, "word_idx").agg(F.bit_or("word").alias("word"))
    return BloomTable(merged, filters[0].num_bits, by)


def merge_groups(bloom: BloomTable) -> BloomTable:
    """OR the filters of all groups into one, in a single pass over their words."""
    return BloomTable(bloom.words.groupBy("word_idx").agg(F.bit_or("word").alias("word")), bloom.num_bits)


def might_contain(df: DataFrame, bloom: BloomTable, key: Column) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be in the filter (every true member is kept).

    The filter's word table is broadcast to every task when its size bound allows,
    so the probe side is never shuffled; a larger filter is joined by word index.
    """
    probe = df.withColumn("_bucket", md5_bucket(key, bloom.num_bits)).where(
        F.col("_bucket").isNotNull())
    probe = probe.withColumn("_w", B.word_index(F.col("_bucket")))
    words = bloom.words.select(F.col("word_idx").alias("_w2"), F.col("word").alias("_word"))
    if bloom.num_bits // 64 + 1 <= BROADCAST_MAX_WORDS:
        words = F.broadcast(words)
    cond = (probe["_w"] == words["_w2"]) & B.has_bit(words["_word"], B.bit_index(probe["_bucket"]))
    return probe.join(words, cond, "left_semi").drop("_bucket", "_w")


def mark_contains(df: DataFrame, bloom: BloomTable, key: Column, name: str = "maybe") -> DataFrame:
    """``df`` with a boolean column ``name``: whether ``key`` may be in the filter."""
    probe = df.withColumn("_bucket", md5_bucket(key, bloom.num_bits))
    probe = probe.withColumn("_w", B.word_index(F.col("_bucket")))
    words = bloom.words.select(F.col("word_idx").alias("_w"), F.col("word").alias("_word"))
    if bloom.num_bits // 64 + 1 <= BROADCAST_MAX_WORDS:
        words = F.broadcast(words)
    hit = F.coalesce(B.has_bit(F.col("_word"), B.bit_index(F.col("_bucket"))), F.lit(False))
    return probe.join(words, "_w", "left").withColumn(name, hit).drop("_bucket", "_w", "_word")


def first_seen(df: DataFrame, keys: list[str], order_by: str, key_text: Column,
               num_bits: int = DEFAULT_BLOOM_BITS) -> DataFrame:
    """Approximate de-duplication through a filter of ``num_bits`` single-hash slots.

    Rows are taken in ``order_by`` order; a key is new only if its slot is still
    unset, so the first key of each slot keeps its first row and any later key that
    collides with it is lost. Each slot keeps the earliest ``(order_by, keys)``.
    """
    first_rows = df.groupBy(*keys).agg(F.min(order_by).alias(order_by))
    slotted = first_rows.withColumn("_slot", md5_bucket(key_text, num_bits))
    best = slotted.groupBy("_slot").agg(F.min(F.struct(order_by, *keys)).alias("_first"))
    return best.select(*[F.col(f"_first.{k}").alias(k) for k in keys],
                       F.col(f"_first.{order_by}").alias(order_by))
