"""Delimited lines, folder tables and inclusion dependency discovery."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sievekit.functions.delimited import field_count, split_fields
from sievekit.operators import inclusion as ind
from sievekit.plans import folder_inds
from sievekit.sources import line_tables as lt

from . import brute

LINE_CASES = [
    '"a";"b;c";;"";"x ""y"""',
    "",
    ";",
    "a;",
    '"R01";"Renñan  "',
    '"q";"unterminated',
    'plain;"quoted"junk;z',
    '"";""',
    '"1";"01";"1.0";" 1"',
]


def test_split_matches_scanner(spark):
    df = spark.createDataFrame([(c,) for c in LINE_CASES], "line string")
    got = df.select("line", split_fields(F.col("line")).alias("f"),
                    field_count(F.col("line")).alias("n")).collect()
    for row in got:
        want = brute.split_line(row.line)
        assert row.f == want, row.line
        assert row.n == len(want)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.one_of(st.none(), st.text(alphabet='ab;" ', max_size=4)), min_size=1,
                         max_size=4), min_size=1, max_size=6))
def test_split_round_trip(spark, rows):
    def render(v):
        if v is None:
            return ""
        return '"' + v.replace('"', '""') + '"'
    lines = [";".join(render(v) for v in r) for r in rows]
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(
        split_fields(F.col("line")).alias("f")).collect()
    assert [list(r.f) for r in got] == [list(r) for r in rows]


def _lines_df(spark, files: dict):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def _pairs(df):
    return {(r.dependent, r.referenced) for r in df.collect()}


def test_nation_region_report(spark):
    nation = ['"N_NATIONKEY";"N_NAME";"N_REGIONKEY";"N_COMMENT"'] + [
        f'"{k}";"NATION{k:02d}                 ";"{k % 5}";" note {k} "' for k in range(25)]
    region = ['"R_REGIONKEY";"R_NAME";"R_COMMENT"'] + [
        f'"{k}";"REGION{k}                  ";"region {k}"' for k in range(5)]
    lines = _lines_df(spark, {"tpch_nation.csv": nation, "tpch_region.csv": region})
    cells = lt.cells_from_lines(lines, qualify=False)
    report = {r.line for r in ind.format_inds(ind.discover_inds(cells)).collect()}
    assert report == {"N_REGIONKEY < N_NATIONKEY, R_REGIONKEY",
                      "R_REGIONKEY < N_NATIONKEY, N_REGIONKEY"}


def test_folder_edge_cases(spark):
    files = {
        "a.csv": ['"k";"pad";"empty";"z"', '"1";"x ";;"01"', '"2";"y";;"1"', '"3";"";;'],
        "b.csv": ['"k";"pad"', '"1";"x "', '"2";"y"', '"3";""', '"4";"x"'],
        "header_only.csv": ['"h1";"h2"'],
        "Other.CSV": ['"k"', '"1"'],
        "notes.txt": ["k", "1"],
    }
    lines = _lines_df(spark, files)
    pairs = _pairs(ind.discover_inds(lt.cells_from_lines(lines)))
    values = brute.attribute_values(brute.folder_tables(
        [(f, i, x) for f, ls in files.items() for i, x in enumerate(ls)]))
    assert pairs == brute.ind_pairs(values)
    assert ("a.k", "b.k") in pairs and ("b.k", "a.k") not in pairs
    assert not any("empty" in a or "empty" in b for a, b in pairs)
    assert not any("Other" in a or "notes" in a for a, _ in pairs)
    tables = {r.table_name: r.n_lines for r in lt.list_tables(lines).collect()}
    assert tables == {"a": 3, "b": 4, "header_only": 0}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.lists(st.one_of(st.none(), st.sampled_from(["1", "01", "2", "a", ""])),
                                  min_size=2, max_size=2), min_size=1, max_size=5),
                min_size=1, max_size=3))
def test_inds_equal_brute_force(spark, tables):
    files = {}
    for t, rows in enumerate(tables):
        lines = ['"c0";"c1"']
        for r in rows:
            lines.append(";".join("" if v is None else f'"{v}"' for v in r))
        files[f"t{t}.csv"] = lines
    raw = [(f, i, x) for f, ls in files.items() for i, x in enumerate(ls)]
    lines = _lines_df(spark, files)
    got = _pairs(ind.discover_inds(lt.cells_from_lines(lines)))
    assert got == brute.ind_pairs(brute.attribute_values(brute.folder_tables(raw)))


def test_long_quoted_field_splits(spark):
    # A made-up line whose first field is a quoted text far longer than a thread
    # stack would allow a per-character regex recursion to handle.
    line = '"' + "x" * 200_000 + '";"a""b";;"";plain'
    row = spark.createDataFrame([(line,)], "line string").select(
        split_fields(F.col("line")).alias("f"), field_count(F.col("line")).alias("n")).first()
    assert row.n == 5
    assert row.f == ["x" * 200_000, 'a"b', None, "", "plain"]


def test_per_column_melt_equals_row_melt(spark):
    # Made-up rows: nulls, a repeated row, the same value in several columns, and a
    # column type (double) that is left out of the melt.
    df = spark.createDataFrame(
        [(1, "a", None, 1.5), (1, "a", None, 1.5), (None, "1", 7, 2.0), (2, None, 1, None)],
        "k long, s string, n int, x double")
    for qualify in (False, True):
        rows = sorted(ind.melt_cells(df, "t", qualify=qualify).collect())
        cols = sorted(ind.melt_cells(df, "t", qualify=qualify, per_column=True).collect())
        assert rows == cols
    assert len(rows) == 8


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, spark, tables_dirs):
    if request.param not in tables_dirs:
        pytest.skip("no such tables")
    d = tables_dirs[request.param]
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(d, "csv_lines.parquet"))
            .select("file_name", "line_no", "line").collect()]
    tables = brute.folder_tables(rows)
    return d, tables, brute.attribute_values(tables), brute.attribute_values(tables, qualify=False)


def test_discovery_on_tables(spark, folder):
    d, tables, values, bare = folder
    pairs = brute.ind_pairs(values)
    assert _pairs(folder_inds.cross_table_inds(spark, d)) == {
        (a, b) for a, b in pairs if a.split(".")[0] != b.split(".")[0]}
    assert _pairs(folder_inds.discover_inds_unqualified(spark, d)) == brute.ind_pairs(bare)
    lists = {r.dependent: list(r.referenced) for r in folder_inds.intersect_lists(spark, d).collect()}
    assert lists == {a: sorted(b for b in values if (a, b) in pairs) for a in values}
    equal = {(r.attr_a, r.attr_b) for r in folder_inds.equal_value_columns(spark, d).collect()}
    assert equal == {(a, b) for a, b in pairs if a < b and (b, a) in pairs}
    stats = {(r.dependent, r.referenced): (r.dependent_values, r.referenced_values)
             for r in folder_inds.ind_support_stats(spark, d).collect()}
    assert stats == {(a, b): (len(values[a]), len(values[b])) for a, b in pairs}
    report = {r.dependent: r.line for r in folder_inds.ind_report_lines(spark, d).collect()}
    assert report == {a: f"{a} < " + ", ".join(sorted(b for x, b in pairs if x == a))
                      for a in {x for x, _ in pairs}}


def test_sets_and_lists_on_tables(spark, folder):
    d, tables, values, _ = folder
    holders = {}
    for attr, vs in values.items():
        for v in vs:
            holders.setdefault(v, set()).add(attr)
    sets = {r.value: tuple(r.attrs) for r in folder_inds.attribute_sets(spark, d).collect()}
    assert sets == {v: tuple(sorted(a)) for v, a in holders.items()}
    counts = {tuple(r.attrs): r.n_values for r in folder_inds.distinct_attribute_sets(spark, d).collect()}
    want = {}
    for a in sets.values():
        want[a] = want.get(a, 0) + 1
    assert counts == want
    lists = {(r.dependent, tuple(r.candidates)) for r in folder_inds.inclusion_lists(spark, d).collect()}
    assert lists == {(x, tuple(y for y in s if y != x)) for s in want for x in s}
    n_cells = sum(
        sum(1 for i, _ in enumerate(cols) if i < len(f) and f[i] is not None)
        for cols, data, _ in tables.values() for f in data.values())
    assert folder_inds.melt_cells(spark, d).count() == n_cells


def test_line_quarantine_on_tables(spark, folder):
    d, tables, _, _ = folder
    ragged = {(r.file_name, r.line_no): (r.n_fields, r.expected)
              for r in folder_inds.ragged_rows(spark, d).collect()}
    kept = {(r.file_name, r.line_no) for r in folder_inds.drop_ragged_rows(spark, d).collect()}
    want_ragged, want_kept = {}, set()
    for f, (cols, data, raw) in tables.items():
        for ln, fields in data.items():
            if len(fields) != len(cols):
                want_ragged[(f, ln)] = (len(fields), len(cols))
            else:
                want_kept.add((f, ln))
    assert ragged == want_ragged
    assert kept == want_kept
    assert folder_inds.drop_ragged_rows(spark, d).count() == len(want_kept)
    assert folder_inds.drop_ragged_rows(spark, d).select("line_no").distinct().count() == \
        len({ln for _, ln in want_kept})
    fields = folder_inds.parse_delimited_rows(spark, d)
    assert fields.count() == sum(len(f) for _, data, _ in tables.values() for f in data.values())
    loaded = {r.table_name: (r.n_columns, r.rows_written, r.rows_quarantined)
              for r in folder_inds.load_csv_folder_tables(spark, d).collect()}
    assert loaded == {
        f[:-4]: (len(cols), sum(1 for x in data.values() if len(x) == len(cols)),
                 sum(1 for x in data.values() if len(x) != len(cols)))
        for f, (cols, data, _) in tables.items()}


def test_missing_folder_is_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        folder_inds.discover_inds_in_folder(spark, str(tmp_path / "absent"), str(tmp_path / "r"))
    (tmp_path / "only.txt").write_text("a\n1\n")
    with pytest.raises(ValueError):
        folder_inds.discover_inds_in_folder(spark, str(tmp_path), str(tmp_path / "r"))


def test_real_folder_matches_line_table(spark, tmp_path):
    files = {
        "a.csv": ['"k";"v"', '"1";"x"', '"2";""', '"3";'],
        "b.csv": ['"k";"w"', '"1";"x"', '"2";""', '"3";"z"', '"4";'],
        "skip.txt": ["k", "9"],
    }
    for name, ls in files.items():
        (tmp_path / name).write_text("\n".join(ls) + "\n", encoding="utf-8")
    got = _pairs(folder_inds.discover_inds_in_folder(spark, str(tmp_path), str(tmp_path / "report")))
    raw = [(f, i, x) for f, ls in files.items() for i, x in enumerate(ls)]
    assert got == brute.ind_pairs(brute.attribute_values(brute.folder_tables(raw)))
    report = sorted(open(p).read() for p in (tmp_path / "report").glob("part-*"))
    assert "".join(report).strip().splitlines()[0].startswith("a.k < ")


def test_names_that_differ_in_case_and_tables_in_parts(spark, tmp_path):
    (tmp_path / "codes.csv").write_text('"Code";"code";"a.b"\n"1";"x";"1"\n"2";"";"1"\n', encoding="utf-8")
    # A table written by Spark is a folder of part files, each with the header.
    spark.createDataFrame([("1",), ("2",), ("3",)], "k string").repartition(2).write.csv(f"{tmp_path}/parts.csv", sep=";", header=True)
    got = _pairs(folder_inds.discover_inds_in_folder(spark, str(tmp_path), str(tmp_path / "report")))
    assert got == {("codes.Code", "parts.k"), ("codes.a.b", "codes.Code"), ("codes.a.b", "parts.k")}
