"""Periodic runs against an exhaustive search over small alphabets and odd texts."""

import random

import pytest

from sievekit.llm import periodic_runs
from sievekit.llm.periodic_runs import collapse_runs, run_digests


def _all_runs(words, min_words, min_repeats):
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            size = j + period - i
            smaller = any(all(words[k] == words[k + p] for k in range(i, i + size - p)) for p in range(1, period))
            if j > i and size >= max(min_words, min_repeats * period) and not smaller:
                found.append((i, size, period))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapsed(words, runs):
    repeated = {i for start, size, period in runs for i in range(start + period, start + size)}
    return " ".join(word for i, word in enumerate(words) if i not in repeated)


@pytest.mark.parametrize("min_words, min_repeats, tree_words", [(6, 4, 50_000), (2, 2, 40)])
def test_runs_equal_exhaustive_search(spark, monkeypatch, min_words, min_repeats, tree_words):
    monkeypatch.setattr(periodic_runs, "TREE_WORDS", tree_words)
    draw = random.Random(5)
    texts = [None, "", " \t\n ", "a", "a a a a a", "a a a a a a", "so so so so \x0b so\rso so", "\x85x \x85x " * 5, "x y " * 4_000]
    for _ in range(400):
        words = [draw.choice("abc"[:draw.randint(1, 3)]) for _ in range(draw.randint(0, 20))]
        root = [draw.choice("abcd") for _ in range(draw.randint(1, 5))]
        texts.append(" ".join(words + (root * 9)[:draw.randint(1, 40)] + words[:3]))
    # Repeated rows, and columns with names that the operator itself uses.
    rows = [(i, text, "mine", i) for i, text in enumerate([*texts, texts[-1]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, collapsed string, start int").repartition(3)
    got = collapse_runs(docs, min_words, min_repeats)
    assert got.columns == ["doc_id", "text", "start", "runs", "collapsed"]
    found = {r.doc_id: r for r in got.collect()}
    assert len(found) == len(rows)
    for i, text, _, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        want = _all_runs(words, min_words, min_repeats) if len(words) < 1_000 else [(0, 8_000, 2)]
        assert [tuple(run) for run in found[i].runs] == want
        assert found[i].collapsed == _collapsed(words, want)


def test_digests_name_the_longest_run(spark):
    texts = [(1, "a a a a a a b b b b b b"), (2, "one two"), (3, None)]
    rows = {r.doc_id: r for r in run_digests(collapse_runs(spark.createDataFrame(texts, "doc_id long, text string"))).collect()}
    assert rows[1][1:6] == (2, 0, 6, 1, 6_000)
    assert rows[2][1:6] == rows[3][1:6] == (0, None, None, None, None)


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(spark.createDataFrame([], "doc_id long, text string"), min_repeats=1)
