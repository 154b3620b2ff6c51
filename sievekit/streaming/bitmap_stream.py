"""Streaming maintenance of word tables.

``maintain_bitmaps`` folds each micro-batch of membership rows into a stored word
table. OR is commutative and idempotent, so every batch appends its own words and
readers combine all parts; a retried batch rewrites its own part only.

``apply_update_stream`` applies a stream of bit changes that may arrive out of
effect-time order. Every batch appends its changes to a stored log, then
recomputes only the sets the batch touched from the initial members and that
set's whole log, so a late change still takes its ``applied_at`` place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bitmaps as bm
from .common import batch_path, read_batches, run_until_drained, write_batch

WORDS = "set_id string, word_idx bigint, word bigint"


def read_word_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current word table: the OR of all parts appended so far."""
    parts = read_batches(spark, table_dir, WORDS)
    return parts.groupBy("set_id", "word_idx").agg(F.bit_or("word").alias("word"))


def maintain_bitmaps(members: DataFrame, table_dir: str, checkpoint: str,
                     available_now: bool = True):
    """Start a stream folding membership rows into the word table at ``table_dir``."""
    def fold(batch: DataFrame, batch_id: int) -> None:
        write_batch(bm.build_bitmaps(batch), table_dir, batch_id)

    writer = members.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


LOG = "update_id bigint, set_id string, pos bigint, op string, applied_at timestamp"
TOUCHED = "set_id string"


def read_updated_sets(spark: SparkSession, out_dir: str, initial: DataFrame) -> DataFrame:
    """Current sets: each touched set from the last batch that recomputed it, others as built."""
    touched = read_batches(spark, f"{out_dir}/touched", TOUCHED)
    latest = touched.groupBy("set_id").agg(F.max("batch").alias("batch"))
    words = read_batches(spark, f"{out_dir}/words", WORDS)
    recomputed = words.join(latest, ["set_id", "batch"]).drop("batch")
    untouched = initial.join(latest.select("set_id"), "set_id", "left_anti")
    return untouched.unionByName(recomputed)


def apply_update_stream(members: DataFrame, updates: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True):
    """Start a stream applying bit changes to the member sets, stored under ``out_dir``.

    ``out_dir/log`` keeps every change; ``out_dir/words`` and ``out_dir/touched``
    hold, per batch, the recomputed sets and their names (a set emptied by a
    clear-all has a name but no words). :func:`read_updated_sets` gives the state.
    """
    spark = members.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("update_id", "set_id", "pos", "op", "applied_at"),
                    f"{out_dir}/log", batch_id)
        log = read_batches(spark, f"{out_dir}/log", LOG).drop("batch")
        names = spark.read.parquet(batch_path(f"{out_dir}/log", batch_id)).select("set_id").distinct()
        write_batch(names, f"{out_dir}/touched", batch_id)
        names = spark.read.parquet(batch_path(f"{out_dir}/touched", batch_id))
        scoped_members = members.join(names, "set_id", "left_semi")
        scoped_log = log.join(names, "set_id", "left_semi")
        write_batch(bm.apply_bit_updates(scoped_members, scoped_log), f"{out_dir}/words", batch_id)

    writer = updates.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_bitmap_build(members: DataFrame, table_dir: str, checkpoint: str) -> DataFrame:
    """Drain a membership stream into the word table and return the table."""
    run_until_drained(maintain_bitmaps(members, table_dir, checkpoint))
    return read_word_table(members.sparkSession, table_dir)


def run_update_stream(members: DataFrame, updates: DataFrame, out_dir: str,
                      checkpoint: str) -> DataFrame:
    """Drain a change stream against ``members`` and return the final sets in word form."""
    run_until_drained(apply_update_stream(members, updates, out_dir, checkpoint))
    initial = bm.build_bitmaps(members)
    return read_updated_sets(members.sparkSession, out_dir, initial)
