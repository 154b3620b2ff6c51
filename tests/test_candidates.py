"""Puzzle solving by generated candidate tables and digest joins."""

from __future__ import annotations

import itertools
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from sievekit.operators import candidates as cand
from sievekit.plans import puzzle_jobs
from sievekit.session import join_small, read_if_present
from sievekit.sources.puzzle_files import read_puzzle_files

from . import brute

SCHEMA = ("puzzle_id long, batch_file string, name string, chars string, length_text string, "
          "digest string, hints array<string>, received_at timestamp")
ALPHABET = "ABCDEFG"


def generated_puzzle(k: int):
    """Puzzle ``k`` of a deterministic family with a known plaintext.

    Two live symbols ``i`` and ``j`` spell the secret by the bits of ``k div 3``; the
    five other symbols each get a hint: the alphabet without it, rotated by ``k % 6``.
    Where ``k % 50 == 0`` the secret uses a symbol outside the alphabet.
    """
    i = k % 7
    j = (i + 1 + (k // 7) % 6) % 7
    secret = "".join(ALPHABET[j] if (k // 3) >> p & 1 else ALPHABET[i] for p in range(6))
    if k % 50 == 0:
        secret = "ZZZZZZ"
    hints = []
    for x in ALPHABET:
        if x in (ALPHABET[i], ALPHABET[j]):
            continue
        rest = ALPHABET.replace(x, "")
        r = k % 6
        hints.append(brute.sha(rest[r:] + rest[:r]))
    row = (k, "batch.csv", f"name {k}", ALPHABET, "6", brute.sha(secret), hints, None)
    return row, (None if k % 50 == 0 else secret)


def _solve(spark, rows):
    raw = spark.createDataFrame(rows, SCHEMA)
    return {r.puzzle_id: r.plaintext for r in cand.solve(raw)["solutions"].collect()}


def test_generated_puzzles(spark):
    made = [generated_puzzle(k) for k in range(1, 121)]
    got = _solve(spark, [m[0] for m in made])
    assert got == {m[0][0]: m[1] for m in made}


def test_hint_edge_cases(spark):
    secret = "AABB"
    full = "ABCD"
    hint_c = brute.sha("ABD")
    hint_d = brute.sha("BAC")
    contradicting = brute.sha("BCD")
    rows = [
        (1, "f", None, full, "4", brute.sha(secret), [hint_c, hint_d], None),
        (2, "f", None, full, "4", brute.sha(secret), [], None),
        (3, "f", None, full, "4", brute.sha(secret), None, None),
        (4, "f", None, full, "4", brute.sha(secret), [hint_c, hint_c, None, "0" * 64], None),
        (5, "f", None, full, "4", brute.sha(secret), [contradicting], None),
        (6, "f", None, "xyz", " 2 ", brute.sha("zy"), [brute.sha("zy")], None),
        (7, "f", None, full, "four", brute.sha(secret), [], None),
        (8, "f", None, full, "4", None, [], None),
        (9, "f", None, full, "4", brute.sha(secret).upper(), [], None),
    ]
    got = _solve(spark, rows)
    assert got == {1: "AABB", 2: "AABB", 3: "AABB", 4: "AABB", 5: None, 6: "zy", 9: None}
    raw = spark.createDataFrame(rows, SCHEMA)
    valid, quarantined = cand.parse_puzzles(raw)
    assert {r.puzzle_id for r in quarantined.collect()} == {7, 8}


def test_long_and_junk_lengths_spoil_no_other_row(spark):
    # Hints that leave only "A", and lengths that are long, junk, or beyond any number type.
    only_a = [brute.sha("AC"), brute.sha("BA")]
    good = [generated_puzzle(k) for k in (1, 2, 3)]
    rows = [m[0] for m in good] + [
        (300, "f", None, "ABC", "300", brute.sha("A" * 300), only_a, None),
        (301, "f", None, "ABC", "20000", brute.sha("A" * 20_000), only_a, None),
        (302, "f", None, "ABC", "20000", brute.sha("B"), [], None),
        (303, "f", None, "ABC", "2000000000", brute.sha("B"), only_a, None),
        (304, "f", None, "ABC", "9" * 40, brute.sha("B"), [], None),
        (305, "f", None, "AB", "13", brute.sha("ABBABAABBBABA"), [], None),
        (306, "f", None, "", "3", brute.sha("AAA"), [], None),
    ]
    out = cand.solve(spark.createDataFrame(rows, SCHEMA))
    want = {m[0][0]: m[1] for m in good} | {300: "A" * 300, 301: "A" * 20_000, 305: "ABBABAABBBABA"}
    assert {r.puzzle_id: r.plaintext for r in out["solutions"].collect()} == {r[0]: want.get(r[0]) for r in rows}
    space = {r.puzzle_id: (r.residual_size, r.space) for r in cand.hint_coverage(out["units"]).collect()}
    assert [space[k] for k in (300, 302, 303, 304, 305, 306)] == [(1, 1), (3, None), (1, 1), (3, None), (2, 2 ** 13), (0, 0)]


def test_word_space_holds_every_word_once(spark):
    shapes = [("ab", 1), ("ab", 6), ("ab", 14), ("xyz", 7), ("äöüßé", 5), ("abcdefghi", 4), ("q", 5), ("", 3),
              ("".join(map(chr, range(0x4E00, 0x4E00 + 70))), 2)]
    words = cand.word_space(spark.createDataFrame(shapes, "residual string, length long"))
    got = {(r.residual, r.length): (r.n, r.distinct, r.wrong) for r in words.groupBy("residual", "length").agg(
        F.count("*").alias("n"), F.countDistinct("word").alias("distinct"),
        F.count_if((F.length("word") != F.col("length")) | (F.regexp_replace("word", F.concat(F.lit("["), "residual", F.lit("]")), F.lit("")) != ""))
        .alias("wrong")).collect()}
    assert got == {(s, n): (len(s) ** n, len(s) ** n, 0) for s, n in shapes if s}


def test_reasons_for_unsolved_puzzles(spark):
    full, word = "ABCD", "AABC"
    hides_b, hides_c, hides_d = brute.sha("CAD"), brute.sha("DBA"), brute.sha("CBA")
    rows = [
        (1, "f", None, full, "4", brute.sha(word), [hides_c, hides_b, hides_b, hides_d], None),
        (1, "g", None, full, "4", brute.sha("DDDD"), [hides_d], None),
        (1, "h", None, full, "3", brute.sha(word), [brute.sha("DCB")], None),
        (2, "f", None, full, "4", brute.sha("ZZZZ"), [hides_b], None),
        (3, "f", None, full, "4", brute.sha(word).upper(), [], None),
        (3, "f", None, full, "4", "cut short", [], None),
        (4, "f", None, full, "4", brute.sha(word), [hides_b], None),
        (4, "g", None, full, "4", brute.sha(word), [hides_d], None),
        (5, "f", None, full, "no number", brute.sha(word), [], None),
        (6, "f", None, full, "4", "cut short", [], None),
        (6, "f", None, full, "4", brute.sha("ZZZZ"), [], None),
    ]
    found = cand.explain_unsolved(cand.solve(spark.createDataFrame(rows, SCHEMA))).collect()
    # Puzzle 4 is solved by its other row, puzzle 5 has no valid one.
    assert {r.puzzle_id: tuple(r)[1:] for r in found} == {
        1: ("contradictory_hint", word, sorted([hides_b, hides_c])), 2: ("no_word", None, []),
        3: ("malformed_digest", None, []), 6: ("no_word", None, [])}


def test_empty_input_finishes(spark):
    out = cand.solve(spark.createDataFrame([], SCHEMA))
    assert out["solutions"].count() == 0


def test_permutation_and_word_spaces(spark):
    alphabets = spark.createDataFrame([("abcd",), ("äöü",), ("abcd",)], "chars string")
    perms = cand.permutation_space(alphabets).collect()
    assert len(perms) == math.factorial(4) + math.factorial(3)
    assert len({(r.chars, r.text) for r in perms}) == len(perms)
    for r in perms:
        assert sorted(r.text + r.missing) == sorted(r.chars)
    shapes = spark.createDataFrame([("ab", 3), ("xyz", 2), ("", 4)], "residual string, length int")
    words = {(r.residual, r.word) for r in cand.word_space(shapes).collect()}
    assert len(words) == 2 ** 3 + 3 ** 2
    assert ("ab", "bab") in words and ("xyz", "zx") in words


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def puzzles(request, spark, tables_dirs):
    if request.param not in tables_dirs:
        pytest.skip("no such tables")
    d = tables_dirs[request.param]
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(d, "puzzles.parquet")).select(
        "puzzle_id", "chars", "length_text", "digest", "hints").collect()]
    return d, rows, brute.puzzle_answers(rows)


def test_solutions_on_tables(spark, puzzles):
    d, rows, answers = puzzles
    got = {r.puzzle_id: r.plaintext for r in puzzle_jobs.solve_puzzles(spark, d).collect()}
    assert got == answers
    assert {r.puzzle_id for r in puzzle_jobs.unresolved_puzzles(spark, d).collect()} == \
        {p for p, w in answers.items() if w is None}
    lines = {r.puzzle_id: r.line for r in puzzle_jobs.solution_lines(spark, d).collect()}
    assert lines == {p: f"ID: {p} | Password: {w}" for p, w in answers.items() if w is not None}


def test_coverage_on_tables(spark, puzzles):
    d, rows, _ = puzzles
    got = sorted((r.puzzle_id, r.n_hints, r.n_resolved, r.residual_size, r.space)
                 for r in puzzle_jobs.hint_coverage(spark, d).collect())
    want, seen = [], set()
    for pid, chars, length_text, digest, hints in rows:
        key = (pid, chars, length_text, digest, tuple(hints) if hints is not None else None)
        t = None if length_text is None else length_text.strip()
        if key in seen or digest is None or t is None or not t.isdigit() or int(t) <= 0:
            continue
        seen.add(key)
        table = {brute.sha("".join(p[:-1])): p[-1] for p in itertools.permutations(chars)}
        hs = [h for h in (hints or []) if h is not None]
        excluded = {table[h] for h in hs if h in table}
        r = len([c for c in chars if c not in excluded])
        want.append((pid, len(hs), len(excluded), r, r ** int(t)))
    assert got == sorted(want)


def test_reasons_on_tables(spark, puzzles):
    d, rows, answers = puzzles
    got = {r.puzzle_id: tuple(r)[1:] for r in puzzle_jobs.explain_unsolved_puzzles(spark, d).collect()}
    assert set(got) == {p for p, word in answers.items() if word is None}
    for pid, (cause, plaintext, bad_hints) in got.items():
        mine = [r for r in rows if r[0] == pid and r[3] is not None and (r[2] or "").strip().isdigit()]
        words = sorted({"".join(w) for _, chars, length, digest, _ in mine if len(digest) == 64 and len(chars) ** int(length) < 10 ** 6
                        for w in itertools.product(chars, repeat=int(length)) if brute.sha("".join(w)) == digest})
        if words:
            assert (cause, plaintext) == ("contradictory_hint", words[0]) and bad_hints
        elif cause != "contradictory_hint":
            assert (plaintext, bad_hints) == (None, [])
            assert (cause == "no_word") == any(re.fullmatch("[0-9a-f]{64}", r[3]) for r in mine)


def test_puzzle_files_round_trip(spark, tmp_path):
    made = [generated_puzzle(k) for k in range(1, 30)]
    path = tmp_path / "batch_a.csv"
    with open(path, "w") as h:
        h.write("ID;Name;PasswordChars;PasswordLength;Password;Hints\n")
        for row, _ in made:
            h.write(";".join([str(row[0]), row[2], row[3], row[4], row[5]] + row[6]) + "\n")
    raw = read_puzzle_files(spark, str(tmp_path))
    out = puzzle_jobs.solve_puzzle_table(spark, raw, str(tmp_path / "out"))
    assert {r.puzzle_id: r.plaintext for r in out.collect()} == {m[0][0]: m[1] for m in made}
    text = "".join(open(p).read() for p in sorted((tmp_path / "out" / "lines").glob("part-*")))
    ids = [int(x.split()[1]) for x in text.splitlines()]
    assert ids == sorted(ids) and len(ids) == sum(1 for m in made if m[1])
    summary = spark.read.parquet(str(tmp_path / "out" / "summary")).collect()
    assert [(s.batch_file, s.rows, s.solved, s.open) for s in summary] == [("batch_a.csv", 29, 29, 0)]


def test_lookup_is_reused(spark, tmp_path):
    path = str(tmp_path / "lookup")
    a = spark.createDataFrame([("abc",)], "chars string")
    b = spark.createDataFrame([("abc",), ("wxyz",)], "chars string")
    assert puzzle_jobs.build_digest_lookup(spark, a, path).count() == 6
    assert puzzle_jobs.build_digest_lookup(spark, b, path).count() == 6 + 24
    assert puzzle_jobs.build_digest_lookup(spark, b, path).count() == 6 + 24
    row = puzzle_jobs.build_digest_lookup(spark, a, path).where(F.col("text") == "ab").first()
    assert row.digest == brute.sha("ab") and row.missing == "c"


def test_stored_lookup_is_not_shuffled_or_made_again(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "lookup")
    alphabet = spark.createDataFrame([("abcd",)], "chars string")
    puzzle_jobs.build_digest_lookup(spark, alphabet, path)
    monkeypatch.setattr(cand, "digest_lookup", lambda alphabets: pytest.fail("generated again"))
    lookup = puzzle_jobs.build_digest_lookup(spark, alphabet, path)
    hints = spark.createDataFrame([("abcd", brute.sha("dab"))], "chars string, digest string")
    joined = lookup.hint("merge").join(hints, ["chars", "digest"])
    assert [(r.text, r.missing) for r in joined.collect()] == [("dab", "c")]
    # One exchange, and that is the hints'.
    final_plan = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final_plan.count("Exchange hashpartitioning") == 1


def test_padded_lengths_are_numbers(spark):
    rows = [(t,) for t in ("0000000004", " 12 ", "2000000000", "0", "-3", "4.0", "", None)]
    df = spark.createDataFrame(rows, "length_text string").select(cand.parsed_length(F.col("length_text")))
    assert [r[0] for r in df.collect()] == [4, 12, 2_000_000_000, None, None, None, None, None]


def test_only_a_missing_table_reads_as_none(spark, tmp_path):
    assert read_if_present(spark, f"{tmp_path}/none") is None
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_text("no parquet file, on purpose")
    with pytest.raises(Exception):
        read_if_present(spark, f"{tmp_path}/bad").count()


def test_generated_rows_are_not_sent_through_the_driver(spark):
    words = spark.range(1).select(F.explode(F.sequence(F.lit(1), F.lit(1000))).alias("n"))
    joined = join_small(words, spark.range(5).select(F.col("id").cast("int").alias("n")), "n", max_rows=4)
    assert joined.count() == 4
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
