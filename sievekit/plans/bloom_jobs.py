"""Bloom filter jobs over ``members`` and ``probes``; each takes ``(spark, tables_dir)``.

Member key text is ``set_id:pos`` over rows with a non-null, non-negative position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import DEFAULT_BLOOM_BITS, member_key
from ..operators import bitmaps as bm
from ..operators import bloom as bf
from ..session import read_table

_MICROS_PER_DAY = 86_400_000_000


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the session zone."""
    day = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "members").where(
        F.col("pos").isNotNull() & (F.col("pos") >= 0))


def _member_bloom(spark: SparkSession, tables_dir: str) -> bf.BloomTable:
    m = _members(spark, tables_dir)
    return bf.build_bloom(m, member_key(F.col("set_id"), F.col("pos")), DEFAULT_BLOOM_BITS)


def build_bloom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One filter over all member keys, as words."""
    return _member_bloom(spark, tables_dir).words


def build_bloom_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One filter per set name over its positions (key text: the position)."""
    m = _members(spark, tables_dir)
    return bf.build_bloom(m, F.col("pos").cast("string"), DEFAULT_BLOOM_BITS, by=["set_id"]).words


def merge_blooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filters built per UTC month of ``added_at``, merged by OR into one.

    All months are built in one scan. Members without a time form a group of their own.
    """
    m = _members(spark, tables_dir).withColumn("month", utc_month(F.col("added_at")))
    monthly = bf.build_bloom(m, member_key(F.col("set_id"), F.col("pos")), DEFAULT_BLOOM_BITS, by=["month"])
    return bf.merge_groups(monthly).words


def bloom_filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probe ids that may be members, tested against one broadcast filter."""
    probes = read_table(spark, tables_dir, "probes").where(F.col("pos").isNotNull())
    kept = bf.might_contain(probes, _member_bloom(spark, tables_dir),
                            member_key(F.col("set_id"), F.col("pos")))
    return kept.select("probe_id")


def bloom_false_positive_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many non-member probes the member filter lets through."""
    probes = read_table(spark, tables_dir, "probes").where(F.col("pos").isNotNull())
    members = bm.distinct_members(read_table(spark, tables_dir, "members"))
    flagged = probes.join(members.withColumn("_member", F.lit(True)), ["set_id", "pos"], "left")
    marked = bf.mark_contains(flagged, _member_bloom(spark, tables_dir),
                              member_key(F.col("set_id"), F.col("pos")))
    outside = F.col("_member").isNull()
    return marked.agg(
        F.count("*").cast("long").alias("probes"),
        F.count_if(outside).cast("long").alias("non_members"),
        F.count_if(outside & F.col("maybe")).cast("long").alias("false_positives"),
    ).select(
        "probes", "non_members", "false_positives",
        F.when(F.col("non_members") > 0,
               F.col("false_positives") / F.col("non_members")).alias("rate"),
    )


def first_seen_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate first row per member key through a fixed-size filter."""
    m = _members(spark, tables_dir)
    return bf.first_seen(m, ["set_id", "pos"], "added_at",
                         member_key(F.col("set_id"), F.col("pos")), DEFAULT_BLOOM_BITS)
