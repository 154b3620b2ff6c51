"""Streaming approximate de-duplication through a fixed-size single-hash filter.

A row is new when the filter slot of its key has never been seen. The stream keeps
one state entry per slot, so its state never exceeds ``num_bits`` entries however
long it runs; a key that collides with an earlier key in its slot is lost, as in a
Bloom filter. Output rows go to an append-only parquet sink, and the checkpoint
makes a restarted stream continue without emitting a key twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import DEFAULT_BLOOM_BITS, md5_bucket


def first_seen_stream(rows: DataFrame, keys: list[str], key_text: Column, out_dir: str,
                      checkpoint: str, num_bits: int = DEFAULT_BLOOM_BITS,
                      available_now: bool = True):
    """Start the de-duplicating stream; rows of new keys are appended to ``out_dir``."""
    slotted = rows.withColumn("_slot", md5_bucket(key_text, num_bits))
    deduped = slotted.dropDuplicates(["_slot"]).drop("_slot")
    writer = (
        deduped.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
