"""Jobs over a folder of delimited files: table listing, parsing, loading and IND discovery.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the parquet
table ``csv_lines`` (one row per line of each file of the folder), and returns a
DataFrame. Jobs that must leave files behind write them under a new run folder
inside the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import inclusion as ind
from ..session import new_run_dir, read_table
from ..sources import line_tables as lt
from ..sources.csv_folder import read_csv_tables
from ..sources.sinks import write_ind_report

STAR_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_lines").select("file_name", "line_no", "line")


def _set_counts(spark: SparkSession, tables_dir: str, qualify: bool = True) -> DataFrame:
    lines = _lines(spark, tables_dir)
    cells = lt.cells_from_lines(lines, qualify=qualify)
    return ind.attribute_set_counts(cells, lt.attribute_list(lines, qualify))


def list_csv_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables of the folder with their header columns and data line counts."""
    return lt.list_tables(_lines(spark, tables_dir))


def parse_delimited_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of every data line, null kept apart from empty text."""
    return lt.parse_rows(_lines(spark, tables_dir))


def ragged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine list of data lines whose field count differs from the header's."""
    return lt.ragged_lines(_lines(spark, tables_dir))


def drop_ragged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines with exactly the header's field count."""
    return lt.well_formed_lines(_lines(spark, tables_dir))


def melt_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null cell of the folder as ``(attr, value)``, a bag."""
    return lt.cells_from_lines(_lines(spark, tables_dir))


def attribute_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct value with the sorted attributes holding it."""
    lines = _lines(spark, tables_dir)
    return ind.attribute_sets(lt.cells_from_lines(lines), lt.attribute_list(lines))


def distinct_attribute_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct attribute sets and the number of values sharing each."""
    return _set_counts(spark, tables_dir)


def inclusion_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate lists per attribute set member."""
    return ind.inclusion_lists(_set_counts(spark, tables_dir))


def intersect_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per attribute, all attributes that include it (possibly none)."""
    return ind.intersect_lists(_set_counts(spark, tables_dir))


def cross_table_inds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INDs whose two attributes come from different files."""
    lines = _lines(spark, tables_dir)
    pairs = ind.ind_pairs(_set_counts(spark, tables_dir))
    catalog = lt.attribute_catalog(lines).select("attr", "table_name").distinct()
    dep = catalog.select(F.col("attr").alias("dependent"), F.col("table_name").alias("dep_table"))
    ref = catalog.select(F.col("attr").alias("referenced"), F.col("table_name").alias("ref_table"))
    return (
        pairs.join(dep, "dependent").join(ref, "referenced")
        .where(F.col("dep_table") != F.col("ref_table"))
        .select("dependent", "referenced")
    )


def equal_value_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute pairs holding exactly the same distinct values."""
    return ind.equal_value_columns(_set_counts(spark, tables_dir))


def ind_support_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each IND with both sides' distinct value counts."""
    return ind.ind_support_stats(_set_counts(spark, tables_dir))


def _pairs_with_report(spark: SparkSession, set_counts: DataFrame, name: str):
    """Write the IND pairs, then the ordered report built from the written pairs."""
    run = new_run_dir(spark, name)
    ind.ind_pairs(set_counts).write.parquet(f"{run}/pairs")
    pairs = spark.read.parquet(f"{run}/pairs")
    lines = ind.format_inds(pairs)
    write_ind_report(lines, f"{run}/report")
    return pairs, lines


def ind_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report line ``A < B, C`` per dependent; also written as ordered text."""
    _, lines = _pairs_with_report(spark, _set_counts(spark, tables_dir), "ind-report")
    return lines


def discover_inds_unqualified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INDs over bare column names, same-named columns merged; the report is written."""
    pairs, _ = _pairs_with_report(spark, _set_counts(spark, tables_dir, qualify=False),
                                  "ind-unqualified")
    return pairs


def discover_inds_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INDs among the integer and string columns of the star-schema tables."""
    tables = [read_table(spark, tables_dir, t) for t in STAR_TABLES]
    cells = ind.union_cells([ind.melt_cells(t, per_column=True) for t in tables])
    attributes = sorted({f.name for t in tables for f in t.schema.fields
                         if isinstance(f.dataType, ind.MELTED_TYPES)})
    return ind.discover_inds(cells, attributes)


def discover_inds_in_folder(spark: SparkSession, folder: str, report_path: str,
                            qualify: bool = True) -> DataFrame:
    """Read each ``*.csv`` file of ``folder`` as an all-text table and report its INDs.

    Raises ``ValueError`` for a missing folder or one without ``.csv`` files. The
    pairs are returned; the ordered ``A < B, C`` report is written to ``report_path``.
    """
    tables = read_csv_tables(spark, folder)
    cells = ind.union_cells([
        ind.melt_cells(df, table=name, columns=df.columns, qualify=qualify)
        for name, df in tables.items()
    ])
    attributes = sorted({(f"{name}.{c}" if qualify else c)
                         for name, df in tables.items() for c in df.columns})
    set_counts = ind.attribute_set_counts(cells, attributes)
    ind.ind_pairs(set_counts).write.mode("overwrite").parquet(f"{report_path}.pairs")
    pairs = spark.read.parquet(f"{report_path}.pairs")
    write_ind_report(ind.format_inds(pairs), report_path)
    return pairs


def _unique_names(columns: list) -> list[str]:
    names, seen = [], set()
    for i, c in enumerate(columns):
        name = c if c else f"_c{i}"
        base, k = name, 1
        # Column names that differ only in case are the same to Spark.
        while name.lower() in seen:
            name, k = f"{base}_{k}", k + 1
        seen.add(name.lower())
        names.append(name)
    return names


def load_folder_tables(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write one all-text table per ``.csv`` file and quarantine its ragged lines.

    Well-formed lines are parsed once into a staging table partitioned by table
    name; each output table then reads only its own partition. Ragged lines go to
    ``<out_dir>/quarantine`` with file name, line number and raw text.
    """
    data = lt.data_lines(lines)
    good = data.where(F.col("n_fields") == F.col("expected"))
    bad = data.where(F.col("n_fields") != F.col("expected"))
    bad.select("table_name", "file_name", "line_no", "n_fields", "line").write.mode("overwrite") \
        .parquet(f"{out_dir}/quarantine")
    good.select("table_name", lt.split_fields(F.col("line")).alias("fields")) \
        .write.mode("overwrite").partitionBy("table_name").parquet(f"{out_dir}/staging")
    heads = lt.headers(lines).select("table_name", "columns").collect()
    # With its type given, a table named 01 stays apart from one named 1.
    staging = spark.read.schema("fields array<string>, table_name string").parquet(f"{out_dir}/staging")
    for row in heads:
        names = _unique_names(list(row.columns))
        (staging.where(F.col("table_name") == row.table_name)
         .select([F.col("fields")[i].alias(n) for i, n in enumerate(names)])
         .write.mode("overwrite").parquet(f"{out_dir}/tables/{row.table_name}"))
    counts = data.groupBy("table_name").agg(
        F.count_if(F.col("n_fields") == F.col("expected")).alias("rows_written"),
        F.count_if(F.col("n_fields") != F.col("expected")).alias("rows_quarantined"),
    )
    return (
        lt.headers(lines).join(counts, "table_name", "left")
        .select("table_name", F.col("n_columns").cast("int"),
                F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"),
                F.coalesce("rows_quarantined", F.lit(0)).cast("long").alias("rows_quarantined"))
    )


def load_csv_folder_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every ``.csv`` file of the folder as its own table; report the counts."""
    return load_folder_tables(spark, _lines(spark, tables_dir),
                              new_run_dir(spark, "csv-tables"))
