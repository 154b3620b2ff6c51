"""From raw documents to a training mix, one written table per stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on every document that the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.llm import decontaminate, line_dedup, mixing, shingle_join, toxicity
from sievekit.session import materialize, read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score 0.7 or more for toxicity."""
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"), toxicity.label_fold() != 1)
    return toxicity.score_toxicity(docs, model).where("toxicity < 0.7").drop("toxicity")


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share; a document that loses all of them stays, empty."""
    return (line_dedup.drop_common_lines(docs).drop("n_lines", "n_dropped")
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row as one value, ``row``, beside ``key``, which rows share only if they repeat an id and text.

    Ids may be missing, or stand for several texts; no text is judged by another's id.
    """
    return docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of rows that repeat an id and text.

    It is the one with the smallest id; documents without an id come last.
    """
    keyed = _keyed(docs)
    near = (shingle_join.similar_documents(keyed.select(F.col("key").alias("doc_id"), "row.text"))
            .where("component_id != doc_id").select(F.col("doc_id").alias("key"), F.col("component_id").alias("group")))
    members = materialize(near.union(near.select("group", "group")).distinct())
    rows = keyed.groupBy("key").agg(F.min("row.doc_id").alias("doc_id"), F.count("*").alias("n"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = members.join(rows, "key").groupBy("group").agg(F.min(order)["key"].alias("first"))
    copies = members.join(first, "group").where("key != first").select("key", F.lit(False).alias("kept"))
    repeated = rows.where("n > 1").select("key", F.lit(True).alias("kept"))
    marks = materialize(copies.union(repeated).groupBy("key").agg(F.min("kept").alias("kept")))
    marked = keyed.join(marks, "key", "left")
    return marked.where("kept is null").union(marked.where("kept").dropDuplicates(["key"])).select("row.*")


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = _keyed(docs)
    leaked = (decontaminate.benchmark_leaks(keyed.select(F.col("key").alias("doc_id"), "row.text"),
                                            read_table(spark, tables_dir, "benchmark"))
              .select(F.col("doc_id").alias("key")).distinct())
    return keyed.join(leaked, "key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose documents so that sources reach their shares; adds ``domain``, ``n_tokens`` and ``epochs``."""
    docs = mixing.with_domain(docs)
    return mixing.mix_sources(docs, mixing.source_weights(docs))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_common_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read back for the next."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
