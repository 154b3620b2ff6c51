"""Payload and chunk jobs over ``payloads`` and ``chunks``; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import sha256_hex
from ..operators import chunks as ch
from ..session import new_run_dir, read_table


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payloads")


def _chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chunks")


def split_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payload cut into numbered chunks, sender and receiver carried along."""
    return ch.split_payloads(_payloads(spark, tables_dir), carry=["sender", "receiver"])


def reassemble_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete messages put back together from shuffled, repeated chunk rows."""
    return ch.reassemble_payloads(_chunks(spark, tables_dir))


def incomplete_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be reassembled, with their missing indexes."""
    return ch.incomplete_payloads(_chunks(spark, tables_dir))


def chunk_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resent, garbled, out-of-range and count-mismatch findings."""
    return ch.chunk_anomalies(_chunks(spark, tables_dir))


def sha256_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-256 of each payload's bytes."""
    return _payloads(spark, tables_dir).select("message_id", sha256_hex(F.col("payload")).alias("digest"))


def transfer_volume_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, bytes and chunks per sender and receiver."""
    return ch.transfer_volume(_payloads(spark, tables_dir))


def payload_round_trip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split, shuffle at random, reassemble and compare with the original bytes."""
    payloads = _payloads(spark, tables_dir)
    pieces = ch.split_payloads(payloads, carry=[])
    shuffled = pieces.repartition(spark.sparkContext.defaultParallelism)
    back = ch.reassemble_payloads(shuffled).select("message_id", "chunk_count",
                                                   F.col("payload").alias("back"))
    return payloads.join(back, "message_id", "left").select(
        "message_id",
        F.coalesce("chunk_count", ch.chunk_count(F.length("payload"))).alias("chunk_count"),
        F.coalesce(F.col("back") == F.col("payload"), F.lit(False)).alias("same"),
    )


def transfer_payload_table(spark: SparkSession, payloads: DataFrame, out_dir: str) -> DataFrame:
    """Deliver every payload through a chunk table.

    Writes ``<out_dir>/chunks`` (no chunk above the frame limit), reassembles only
    complete messages from that table and writes them to ``<out_dir>/delivered``.
    """
    chunks = ch.split_payloads(payloads, carry=["sender", "receiver"])
    chunks.write.mode("overwrite").parquet(f"{out_dir}/chunks")
    stored = spark.read.parquet(f"{out_dir}/chunks")
    delivered = ch.reassemble_payloads(stored, carry=["sender", "receiver"]).select(
        "message_id", "sender", "receiver", "chunk_count", "payload")
    delivered.write.mode("overwrite").parquet(f"{out_dir}/delivered")
    return spark.read.parquet(f"{out_dir}/delivered")


def transfer_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut every payload into chunks, write them, reassemble and deliver them intact."""
    return transfer_payload_table(spark, _payloads(spark, tables_dir),
                                  new_run_dir(spark, "transfer"))
