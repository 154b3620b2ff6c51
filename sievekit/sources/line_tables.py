"""A folder of delimited text files held as a table of lines.

The input has one row per physical line: ``file_name``, ``line_no`` (0 is the
header) and the raw ``line``. Rows equal in ``(file_name, line_no)`` are copies of one
line. Only names ending in the table suffix (``.csv``, case-sensitive) are tables,
named without the suffix. Everything here is column expressions and joins, so
parsing runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.delimited import field_count, raw_fields, split_fields, unquote
from ..session import join_small

TABLE_SUFFIX = ".csv"


def table_lines(lines: DataFrame, suffix: str = TABLE_SUFFIX) -> DataFrame:
    """Distinct lines of the table files, with ``table_name`` added."""
    return (
        lines.where(F.col("file_name").endswith(suffix))
        .dropDuplicates(["file_name", "line_no"])
        .withColumn(
            "table_name",
            F.expr(f"substring(file_name, 1, length(file_name) - {len(suffix)})"),
        )
    )


def headers(lines: DataFrame, sep: str = ";", quote: str = '"',
            suffix: str = TABLE_SUFFIX) -> DataFrame:
    """One row per table: ``table_name, file_name, columns, n_columns``."""
    return (
        table_lines(lines, suffix)
        .where(F.col("line_no") == 0)
        .select(
            "table_name",
            "file_name",
            split_fields(F.col("line"), sep, quote).alias("columns"),
        )
        .withColumn("n_columns", F.size("columns"))
    )


def data_lines(lines: DataFrame, sep: str = ";", quote: str = '"',
               suffix: str = TABLE_SUFFIX) -> DataFrame:
    """Distinct data lines with their field count and their header's field count.

    Lines of a file that has no header line are left out: their columns are unknown.
    """
    heads = headers(lines, sep, quote, suffix).select(
        "file_name", F.col("n_columns").alias("expected"))
    body = (
        table_lines(lines, suffix)
        .where(F.col("line_no") > 0)
        .withColumn("n_fields", field_count(F.col("line"), sep, quote))
    )
    return join_small(body, heads, "file_name")


def list_tables(lines: DataFrame, sep: str = ";", quote: str = '"',
                suffix: str = TABLE_SUFFIX) -> DataFrame:
    """Tables of the folder: header columns and the count of distinct data lines."""
    counts = (
        table_lines(lines, suffix)
        .where(F.col("line_no") > 0)
        .groupBy("file_name")
        .agg(F.count("*").alias("n_lines"))
    )
    return (
        headers(lines, sep, quote, suffix)
        .join(counts, "file_name", "left")
        .select(
            "table_name",
            "file_name",
            "columns",
            F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        )
    )


def parse_rows(lines: DataFrame, sep: str = ";", quote: str = '"',
               suffix: str = TABLE_SUFFIX) -> DataFrame:
    """One row per field of every distinct data line, ragged lines included."""
    body = table_lines(lines, suffix).where(F.col("line_no") > 0)
    return body.select(
        "file_name",
        "line_no",
        F.posexplode(raw_fields(F.col("line"), sep, quote)).alias("field_no", "raw"),
    ).select(
        "file_name", "line_no", F.col("field_no").cast("int"),
        unquote(F.col("raw"), quote).alias("value"),
    )


def ragged_lines(lines: DataFrame, sep: str = ";", quote: str = '"',
                 suffix: str = TABLE_SUFFIX) -> DataFrame:
    """Data lines whose field count differs from their header's."""
    return (
        data_lines(lines, sep, quote, suffix)
        .where(F.col("n_fields") != F.col("expected"))
        .select("file_name", "line_no", F.col("n_fields").cast("int"),
                F.col("expected").cast("int"), "line")
    )


def well_formed_lines(lines: DataFrame, sep: str = ";", quote: str = '"',
                      suffix: str = TABLE_SUFFIX) -> DataFrame:
    """Data lines whose field count equals their header's.

    The count comes from the whole line, never from the columns a later step
    reads, so the kept set is the same for a full read, a projection or a count.
    """
    return (
        data_lines(lines, sep, quote, suffix)
        .where(F.col("n_fields") == F.col("expected"))
        .select("file_name", "line_no", "line")
    )


def attribute_catalog(lines: DataFrame, qualify: bool = True, sep: str = ";",
                      quote: str = '"', suffix: str = TABLE_SUFFIX) -> DataFrame:
    """One row per header column: ``file_name, field_no, table_name, column, attr``.

    ``attr`` is ``table.column`` when ``qualify`` is set, else the bare column name,
    in which case same-named columns of different files share one attribute.
    """
    cols = headers(lines, sep, quote, suffix).select(
        "file_name", "table_name",
        F.posexplode("columns").alias("field_no", "column"),
    )
    attr = F.concat_ws(".", "table_name", "column") if qualify else F.col("column")
    return cols.select("file_name", F.col("field_no").cast("int"), "table_name",
                       "column", attr.alias("attr"))


def attribute_list(lines: DataFrame, qualify: bool = True, sep: str = ";", quote: str = '"',
                   suffix: str = TABLE_SUFFIX) -> list[str]:
    """Sorted attribute names of the folder, from its header lines only."""
    catalog = attribute_catalog(lines, qualify, sep, quote, suffix)
    return sorted({r.attr for r in catalog.select("attr").distinct().collect() if r.attr is not None})


def cells_from_lines(lines: DataFrame, qualify: bool = True, sep: str = ";",
                     quote: str = '"', suffix: str = TABLE_SUFFIX) -> DataFrame:
    """Every non-null cell of every distinct data line as ``(attr, value)``, a bag.

    Missing trailing fields are null and so give no cell; fields beyond the header
    have no attribute and are dropped by the join to the (small) column catalog.
    """
    body = table_lines(lines, suffix).where(F.col("line_no") > 0)
    fields = body.select(
        "file_name",
        F.posexplode(split_fields(F.col("line"), sep, quote)).alias("field_no", "value"),
    ).where(F.col("value").isNotNull())
    catalog = attribute_catalog(lines, qualify, sep, quote, suffix).select(
        "file_name", "field_no", "attr")
    return join_small(fields.withColumn("field_no", F.col("field_no").cast("int")),
                      catalog, ["file_name", "field_no"]).select("attr", "value")
