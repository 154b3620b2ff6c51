"""Set jobs over ``members``, ``pos_ranges``, ``bit_updates`` and ``probes``.

Each job takes ``(spark, tables_dir)``. Member sets: each ``set_id`` names the set
of its rows' non-null, non-negative positions; names compare as exact text.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bitmaps as bm
from ..session import new_run_dir, read_table

# Rows added before this instant form the stored snapshot; later rows are the increment.
SNAPSHOT_CUTOFF = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "members")


def _member_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bm.build_bitmaps(_members(spark, tables_dir))


def _range_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bm.bitmaps_from_ranges(read_table(spark, tables_dir, "pos_ranges"))


def build_bitmaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member sets in word form."""
    return _member_words(spark, tables_dir)


def bitmaps_from_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range sets in word form."""
    return _range_words(spark, tables_dir)


def apply_bit_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member sets after the whole change log, stored and read back."""
    words = bm.apply_bit_updates(_members(spark, tables_dir),
                                 read_table(spark, tables_dir, "bit_updates"))
    path = f"{new_run_dir(spark, 'bit-updates')}/sets"
    words.write.parquet(path)
    return spark.read.parquet(path)


def _combine(op: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return bm.combine_bitmaps(_member_words(spark, tables_dir),
                                  _range_words(spark, tables_dir), op)
    return job


bitmap_intersection = _combine("and")
bitmap_intersection.__doc__ = "Per set name, member set AND range set."
bitmap_union = _combine("or")
bitmap_union.__doc__ = "Per set name, member set OR range set."
bitmap_xor = _combine("xor")
bitmap_xor.__doc__ = "Per set name, positions in exactly one of member set and range set."
bitmap_difference = _combine("andnot")
bitmap_difference.__doc__ = "Per set name, member set minus range set."


def filter_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probe ids whose position belongs to the named member set."""
    return bm.filter_members(read_table(spark, tables_dir, "probes"),
                             _member_words(spark, tables_dir)).select("probe_id")


def filter_non_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probe ids with a position outside the named member set."""
    return bm.filter_members(read_table(spark, tables_dir, "probes"),
                             _member_words(spark, tables_dir), negate=True).select("probe_id")


def overlapping_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of member sets that share a position."""
    return bm.overlapping_sets(_members(spark, tables_dir))


def pairwise_overlap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of member sets with their shared count and sizes."""
    return bm.pairwise_overlaps(_members(spark, tables_dir))


def bitmap_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set name in members: size, emptiness, length and words used."""
    members = _members(spark, tables_dir)
    return bm.bitmap_stats(bm.build_bitmaps(members), bm.set_names(members))


def bitmap_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member sets expanded back to one row per member."""
    return bm.bitmap_members(_member_words(spark, tables_dir))


def bitmap_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member set as ascending text."""
    members = _members(spark, tables_dir)
    return bm.bitmap_text(bm.build_bitmaps(members), bm.set_names(members))


def group_equal_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set names whose member sets are equal, with the least name of each group."""
    return bm.group_equal_sets(_members(spark, tables_dir))


def _nearest(direction: str, state: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return bm.nearest_bit(read_table(spark, tables_dir, "probes"),
                              _members(spark, tables_dir), direction, state)
    return job


next_set_bit = _nearest("next", "set")
next_set_bit.__doc__ = "Per probe, the least member at or after its position, or -1."
next_clear_bit = _nearest("next", "clear")
next_clear_bit.__doc__ = "Per probe, the least non-member at or after its position."
previous_set_bit = _nearest("previous", "set")
previous_set_bit.__doc__ = "Per probe, the greatest member at or before its position, or -1."
previous_clear_bit = _nearest("previous", "clear")
previous_clear_bit.__doc__ = "Per probe, the greatest non-member at or before its position, or -1."


def merge_bitmap_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a snapshot word table, then upsert the later rows into it, twice.

    The snapshot holds rows added before :data:`SNAPSHOT_CUTOFF`; each merge writes
    a new version of the table. Merging the increment a second time must leave the
    table unchanged; the second version is returned.
    """
    members = _members(spark, tables_dir)
    cutoff = F.lit(SNAPSHOT_CUTOFF)
    early = members.where(F.col("added_at") < cutoff)
    late = members.where(~(F.col("added_at") < cutoff) | F.col("added_at").isNull())
    run = new_run_dir(spark, "bitmap-increments")
    bm.build_bitmaps(early).write.parquet(f"{run}/v0")
    increment = bm.build_bitmaps(late)
    increment.write.parquet(f"{run}/increment")
    increment = spark.read.parquet(f"{run}/increment")
    bm.merge_increment(spark.read.parquet(f"{run}/v0"), increment).write.parquet(f"{run}/v1")
    bm.merge_increment(spark.read.parquet(f"{run}/v1"), increment).write.parquet(f"{run}/v2")
    return spark.read.parquet(f"{run}/v2")
