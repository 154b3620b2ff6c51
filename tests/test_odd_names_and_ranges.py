"""Folder tables with unusual names, column names with dots, and very long bit ranges."""

from pyspark.sql import functions as F

from sievekit.operators import bitmaps, inclusion
from sievekit.plans.folder_inds import load_folder_tables
from sievekit.session import new_run_dir


def test_tables_keep_their_own_rows_and_columns(spark):
    out = new_run_dir(spark, "odd-names")
    lines = spark.createDataFrame(
        [("1.csv", 0, "Code;code"), ("1.csv", 1, "a;b"), ("01.csv", 0, "w.kg"), ("01.csv", 1, "7"), ("none.csv", 0, "x;y")],
        "file_name string, line_no int, line string")
    counts = {r.table_name: r.rows_written for r in load_folder_tables(spark, lines, out).collect()}
    assert counts == {"1": 1, "01": 1, "none": 0}
    tables = {name: spark.read.parquet(f"{out}/tables/{name}") for name in counts}
    assert {name: [tuple(r) for r in table.collect()] for name, table in tables.items()} == {
        "1": [("a", "b")], "01": [("7",)], "none": []}
    assert tables["01"].columns == ["w.kg"] and tables["none"].columns == ["x", "y"]


def test_a_folder_of_headers_only_gives_empty_tables(spark):
    out = new_run_dir(spark, "headers-only")
    lines = spark.createDataFrame([("a.csv", 0, "x;y")], "file_name string, line_no int, line string")
    assert [r.rows_written for r in load_folder_tables(spark, lines, out).collect()] == [0]
    assert spark.read.parquet(f"{out}/tables/a").count() == 0


def test_cells_of_a_column_with_a_dot(spark):
    table = spark.createDataFrame([("7", 1)], "`w.kg` string, `a``b` int")
    for per_column in (False, True):
        cells = inclusion.melt_cells(table, "t", qualify=True, per_column=per_column)
        assert sorted(map(tuple, cells.collect())) == [("t.a`b", "1"), ("t.w.kg", "7")]


def test_long_ranges_are_cut_into_blocks(spark):
    size = 64 * bitmaps.RANGE_BLOCK
    ranges = spark.createDataFrame([("a", 3, 2 * size + 5), ("a", size, size + 1), ("b", 0, 64), ("c", 5, 5), ("d", 1, None)],
                                   "set_id string, range_start long, range_end long")
    words = bitmaps.bitmaps_from_ranges(ranges)
    found = words.groupBy("set_id").agg(F.count("*"), F.sum(F.bit_count("word")), F.countDistinct("word_idx")).collect()
    assert sorted(map(tuple, found)) == [("a", 2 * bitmaps.RANGE_BLOCK + 1, 2 * size + 2, 2 * bitmaps.RANGE_BLOCK + 1),
                                         ("b", 1, 64, 1)]
