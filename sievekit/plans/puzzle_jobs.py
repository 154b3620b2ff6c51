"""Puzzle jobs: each takes ``(spark, tables_dir)`` and reads the ``puzzles`` table.

The raw rows carry ``puzzle_id, batch_file, name, chars, length_text, digest,
hints, received_at``. See :mod:`sievekit.operators.candidates` for the method.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import candidates as cand
from ..session import join_small, materialize, new_run_dir, read_if_present, read_table, work_root
from ..sources.sinks import solution_lines as render_solution_lines
from ..sources.sinks import write_solutions


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "puzzles")


def parse_puzzles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed valid rows, repeats kept; invalid rows are written to a quarantine table."""
    valid, quarantined = cand.parse_puzzles(_raw(spark, tables_dir))
    run = new_run_dir(spark, "puzzle-parse")
    quarantined.select("puzzle_id", "batch_file", "chars", "length_text", "digest",
                       "reason").write.parquet(f"{run}/quarantine")
    # A length beyond an int is valid but shown as null.
    return valid.select("puzzle_id", "chars", F.col("length").try_cast("int").alias("length"), "digest",
                        F.col("hint_list").alias("hints"))


def permutation_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ordering of each distinct alphabet, split into hint text and missing symbol."""
    return cand.permutation_space(_raw(spark, tables_dir))


# Files that each digest lookup is spread over, by alphabet and digest.
LOOKUP_BUCKETS = 32


def build_digest_lookup(spark: SparkSession, alphabets: DataFrame, path: str) -> DataFrame:
    """Extend the stored hint lookup at ``path`` with alphabets it lacks; return it.

    The lookup is a table bucketed by alphabet and digest, so joins on them do not shuffle it.
    An alphabet counts as present once all its rows are written. If a run is cut off before
    that, or two runs add one alphabet at the same time, some rows are there twice.
    """
    name = f"sievekit_lookup_{sha256(path.encode()).hexdigest()[:16]}"
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} (chars STRING, text STRING, missing STRING, digest STRING) USING parquet
                  CLUSTERED BY (chars, digest) INTO {LOOKUP_BUCKETS} BUCKETS LOCATION '{path}/rows'""")
    wanted = alphabets.select("chars").where(F.col("chars").isNotNull()).distinct()
    present = read_if_present(spark, f"{path}/alphabets", "chars string")
    missing = materialize(wanted if present is None else wanted.join(present, "chars", "left_anti"))
    if not missing.isEmpty():
        cand.digest_lookup(missing).repartition(LOOKUP_BUCKETS, "chars", "digest").write.insertInto(name)
        missing.write.mode("append").parquet(f"{path}/alphabets")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def shared_lookup(spark: SparkSession, alphabets: DataFrame) -> DataFrame:
    """The lookup that all puzzle jobs with the same work folder share and extend."""
    return build_digest_lookup(spark, alphabets, f"{work_root(spark)}/digest-lookup")


def digest_lookup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hint digest lookup for every alphabet in use, stored where later runs and the solver find it."""
    alphabets = _raw(spark, tables_dir).select("chars").distinct()
    lookup = shared_lookup(spark, alphabets)
    return (join_small(lookup, alphabets, "chars", "left_semi").dropDuplicates(["chars", "text"])
            .select("chars", "text", "missing", "digest"))


def _solved(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    raw = _raw(spark, tables_dir)
    return cand.solve(raw, shared_lookup(spark, raw))


def resolve_hints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every resolving hint of every valid row with its arrangement and excluded symbol."""
    return _solved(spark, tables_dir)["resolved"].select(
        "puzzle_id", "hint", "text", "missing").distinct()


def residual_alphabets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid row, the symbols left after every resolved hint."""
    return _solved(spark, tables_dir)["units"].select("puzzle_id", "residual").distinct()


def word_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate word per distinct (residual, length)."""
    return _solved(spark, tables_dir)["words"].withColumn("length", F.col("length").cast("int"))


def match_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows with the word whose digest equals theirs."""
    return _solved(spark, tables_dir)["matches"].select("puzzle_id", "plaintext").distinct()


def unresolved_puzzles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Puzzles no candidate word solves."""
    return cand.unresolved_puzzles(_solved(spark, tables_dir)["solutions"])


def explain_unsolved_puzzles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per open puzzle the cause, and the word and hints where hints contradict the digest."""
    return cand.explain_unsolved(_solved(spark, tables_dir))


def solve_puzzles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per puzzle id with a valid row; plaintext null when unsolved."""
    return _solved(spark, tables_dir)["solutions"]


def hint_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid row: hints given and resolved, residual size and words to try."""
    return cand.hint_coverage(_solved(spark, tables_dir)["units"])


def solve_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch file: rows read, puzzles solved and puzzles open."""
    raw = _raw(spark, tables_dir)
    out = cand.solve(raw, shared_lookup(spark, raw))
    return cand.solve_summary(raw, out["valid"], out["solutions"])


def solution_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ID: <id> | Password: <plaintext>`` per solved puzzle, also written as ordered text."""
    solutions = _solved(spark, tables_dir)["solutions"]
    run = new_run_dir(spark, "solution-lines")
    solutions.write.parquet(f"{run}/solutions")
    stored = spark.read.parquet(f"{run}/solutions")
    write_solutions(stored, f"{run}/lines")
    return render_solution_lines(stored)


def solve_puzzle_table(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Solve raw puzzle rows end to end and leave every product under ``out_dir``.

    Writes ``quarantine`` (invalid rows with the reason), ``solutions``, the ordered
    solution ``lines`` and the per-file ``summary``; returns the stored solutions.
    Unsolvable rows get a null plaintext and empty input gives empty outputs, so the
    job always finishes.
    """
    out = cand.solve(raw, shared_lookup(spark, raw))
    out["quarantined"].select("puzzle_id", "batch_file", "chars", "length_text", "digest",
                              "reason").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    out["solutions"].write.mode("overwrite").parquet(f"{out_dir}/solutions")
    solutions = spark.read.parquet(f"{out_dir}/solutions")
    write_solutions(solutions, f"{out_dir}/lines")
    cand.solve_summary(raw, out["valid"], solutions).write.mode("overwrite") \
        .parquet(f"{out_dir}/summary")
    return solutions
