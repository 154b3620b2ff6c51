"""Jobs that follow set membership over time: retention by cohort and point-in-time lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import read_table


def _utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month, whatever time zone the session has."""
    return F.trunc(F.to_utc_timestamp(ts.cast("timestamp"), F.current_timezone()), "month")


def retention_cohorts(members: DataFrame) -> DataFrame:
    """Per set, the members who joined in one month and were seen in each month since.

    A member's cohort is the month of its earliest row in the set. Rows without a
    position, or with a negative one, are no members.
    """
    months = (members.where("pos >= 0")
              .select("set_id", "pos", _utc_month(F.col("added_at")).alias("active_month")).distinct())
    joined = F.min("active_month").over(Window.partitionBy("set_id", "pos"))
    return (months.withColumn("cohort_month", joined)
            .groupBy("set_id", "cohort_month", "active_month").agg(F.count("*").alias("n_members")))


def last_clears(probes: DataFrame, clears: DataFrame) -> DataFrame:
    """For each probe with an earlier ``clear_all`` of its set, that change's ``at``.

    ``at`` orders all rows. The latest clear is looked up within the hour of the probe, then in
    a table with one row per set and hour, so that no window holds all probes of a set.
    """
    hour = F.date_trunc("hour", F.col("at.t")).alias("hour")
    rows = (clears.select("set_id", "at", hour, F.lit(None).cast("long").alias("pos"), F.col("at").alias("cleared"))
            .unionByName(probes.select("set_id", "at", hour, "pos", F.lit(None).alias("cleared"))))
    within = Window.partitionBy("set_id", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("set_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (rows.groupBy("set_id", "hour").agg(F.max("cleared").alias("cleared"))
             .select("set_id", "hour", F.max("cleared").over(before).alias("earlier")))
    return (rows.withColumn("cleared", F.max("cleared").over(within)).where("pos is not null")
            .join(hours, ["set_id", "hour"])
            .select("set_id", "pos", F.coalesce("cleared", "earlier").alias("at"))
            .where("at is not null").distinct())


def membership_at_probe(members: DataFrame, updates: DataFrame, probes: DataFrame) -> DataFrame:
    """Whether each probed position was in its set at the time of the probe.

    Everything applies in order of time: at one moment members join first, then changes by
    ``update_id``, then the probe looks. A position is in the set when its last join, set,
    clear or clear-all left it there, turned over by each flip since. Probes without a position, or
    with a negative one, find nothing.
    """
    def at(ts: str, rank: int, number: Column) -> Column:
        return F.struct(F.col(ts).cast("timestamp").alias("t"), F.lit(rank).alias("rank"),
                        number.cast("long").alias("number")).alias("at")

    none = F.lit(None).cast("long")
    joins = members.where("pos >= 0").select("set_id", "pos", at("added_at", 0, F.lit(0)), F.lit("set").alias("op"),
                                             none.alias("probe_id")).distinct()
    changes = updates.select("set_id", "pos", at("applied_at", 1, F.col("update_id")), "op", none.alias("probe_id"))
    looks = probes.where("pos >= 0").select("set_id", "pos", at("probed_at", 2, F.col("probe_id")),
                                            F.lit("probe").alias("op"), "probe_id")
    # A clear-all has no position of its own; only probed positions need to know of it.
    cleared = last_clears(looks, changes.where("op = 'clear_all'")).select(
        "set_id", "pos", "at", F.lit("clear").alias("op"), none.alias("probe_id"))
    events = (joins.unionByName(changes.where("pos >= 0 and op in ('set', 'clear', 'flip')"))
              .unionByName(cleared).unionByName(looks))
    so_far = Window.partitionBy("set_id", "pos").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    fixed = F.when(F.col("op").isin("set", "clear"), F.struct((F.col("op") == "set").alias("on"), "flips"))
    answers = (events.withColumn("flips", F.count_if(F.col("op") == "flip").over(so_far))
               .withColumn("last", F.last(fixed, ignorenulls=True).over(so_far)).where("op = 'probe'")
               .select("probe_id", "set_id", "pos",
                       (F.coalesce("last.on", F.lit(False))
                        != ((F.col("flips") - F.coalesce("last.flips", F.lit(0))) % 2 == 1)).alias("was_member")))
    return answers.unionByName(probes.where("pos is null or pos < 0")
                               .select("probe_id", "set_id", "pos", F.lit(False).alias("was_member")))


def member_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention of the members of every set."""
    return retention_cohorts(read_table(spark, tables_dir, "members"))


def membership_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership of every probed position at the moment of its probe."""
    return membership_at_probe(*(read_table(spark, tables_dir, t) for t in ("members", "bit_updates", "probes")))
