"""Puzzle rows from a folder of positional ';' files.

Fields by position: 0 id, 1 name (unused), 2 alphabet, 3 word length, 4 digest, and
every further field a hint, however many there are. Lines are split with the
quote-aware splitter, so an unquoted empty field is null. A line whose first field
is not an integer (a header line, for instance) is not a puzzle row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.delimited import split_fields


def puzzle_rows(lines: DataFrame, sep: str = ";", quote: str = '"') -> DataFrame:
    """Raw puzzle rows from ``(batch_file, value)`` text lines."""
    f = lines.withColumn("_f", split_fields(F.col("value"), sep, quote))
    n_hints = F.greatest(F.size("_f") - 5, F.lit(0))
    return f.select(
        F.regexp_replace(F.col("_f")[0], r"^\s+|\s+$", "").try_cast("long").alias("puzzle_id"),
        "batch_file",
        F.col("_f")[1].alias("name"),
        F.col("_f")[2].alias("chars"),
        F.col("_f")[3].alias("length_text"),
        F.col("_f")[4].alias("digest"),
        F.slice("_f", 6, n_hints).alias("hints"),
        F.lit(None).cast("timestamp").alias("received_at"),
    ).where(F.col("puzzle_id").isNotNull())


def read_puzzle_files(spark: SparkSession, folder: str, sep: str = ";", quote: str = '"') -> DataFrame:
    """All puzzle rows of the files in ``folder``; ``batch_file`` is each row's file name.

    In a folder that Spark partitioned by ``batch_file``, the partition gives the name.
    """
    lines = spark.read.text(folder)
    name = "batch_file" if "batch_file" in lines.columns else "_metadata.file_name"
    return puzzle_rows(lines.select(F.col(name).cast("string").alias("batch_file"), "value"), sep, quote)
