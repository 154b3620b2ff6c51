"""Removal of lines that many documents share, such as menus and licence notices."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sievekit.llm.words import ASCII_SPACE
from sievekit.session import materialize, read_table

LINE_KEYS = "doc_id long, keys array<binary>"


def line_key(line: str) -> bytes:
    """A digest of the line without outer ASCII white space and with A-Z in lower case.

    A line that is empty after that has the key ``b""`` and is never counted or dropped.
    """
    core = line.encode("utf-8", "surrogatepass").strip(ASCII_SPACE).lower()
    return blake2b(core, digest_size=16).digest() if core else b""


def _text_lines(batch: pa.RecordBatch) -> list[list[str]]:
    return [(text or "").split("\n") for text in batch["text"].to_pylist()]


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [list({line_key(line) for line in lines} - {b""}) for lines in _text_lines(batch)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(keys, pa.list_(pa.binary()))], ["doc_id", "keys"])


def _without_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pa.RecordBatch.from_struct_array(batch["row"])
        texts, before, dropped = [], [], []
        for lines, common in zip(_text_lines(rows), batch["common"].to_pylist()):
            common = set(common or ())
            kept = [line for line in lines if line_key(line) not in common] if common else lines
            texts.append("\n".join(kept))
            before.append(len(lines))
            dropped.append(len(lines) - len(kept))
        columns = dict(zip(rows.schema.names, rows.columns))
        columns |= {"text": pa.array(texts, pa.string()), "n_lines": pa.array(before, pa.int64()),
                    "n_dropped": pa.array(dropped, pa.int64())}
        yield pa.RecordBatch.from_pydict(columns)


def drop_common_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_docs`` documents.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are carried along. The result
    has the same rows and columns with the shortened ``text``, and ``n_lines`` and
    ``n_dropped``. Lines that stay keep their order. A null or empty text is one empty
    line, and empty lines are never dropped. Rows with the same ``doc_id`` (or with none)
    count as one document. Columns already named ``n_lines`` or ``n_dropped`` are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    # One row for each document and key: a line repeated within a document counts once.
    keys = materialize(docs.select("doc_id", "text").mapInArrow(_line_keys, LINE_KEYS)
                       .select("doc_id", F.explode("keys").alias("key")).dropDuplicates())
    common = keys.groupBy("key").count().where(F.col("count") >= min_docs).select("key")
    # Each document gets only its own common keys, so nothing is sized by the corpus.
    found = keys.join(common, "key").groupBy("doc_id").agg(F.collect_list("key").alias("common"))
    schema = StructType([*docs.schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    # The row travels as one value, so that no column of it can clash with the names used here.
    return (docs.select(F.struct("*").alias("row"))
            .join(found, F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left").select("row", "common")
            .mapInArrow(_without_common, schema))


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the lines before and dropped, and a digest of the text that stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
