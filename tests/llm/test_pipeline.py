"""The stages from raw documents to a training mix, each against plain Python over small rows."""

from collections import Counter

import pytest

import corpus_pipeline
from sievekit.llm import line_dedup, mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key string, key2 string, _doc long, _common string"
PLAIN = [f"word{k}" for k in range(60)]
ITEM = "the small grey heron waits beside a frozen pond until evening light fades over the hills"


def _documents(spark, rows):
    """Rows of id and text beside columns whose names the stages could use themselves."""
    return spark.createDataFrame([(i, t, "en", f"web{k % 3}", len(t or ""), "a", "b", 7, "c") for k, (i, t) in enumerate(rows)], SCHEMA)


def _kept(df):
    return Counter((row.doc_id, row.text) for row in df.collect())


def _set(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def _one_of_each_group(rows):
    """Groups by comparing all pairs; of each, the row with the smallest id stays."""
    rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    sets, group = [_set(text) for _, text in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return Counter(rows[g] for g in set(group))


def test_one_of_each_group_stays(spark):
    text, near = " ".join(PLAIN), " ".join(PLAIN[:-1] + ["end"])
    other, third = " ".join(PLAIN[::-1]), " ".join(PLAIN[::2])
    # Id 5 stands for two texts, of which only one has a copy; two rows repeat, and some have no id.
    rows = [(3, text), (5, near), (5, other), (7, third), (7, third), (7, third), (None, text), (None, "no id at all here"),
            (None, "no id at all here"), (8, None), (8, None), (9, ""), (10, "")]
    docs = _documents(spark, rows)
    found = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    assert _kept(found) == _one_of_each_group(rows)


def test_leaked_items_are_dropped_with_and_without_an_id(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    halves = ITEM.split()[8:] + ["and"] + ITEM.split()[:8]
    clean = [(2, "a clean text"), (None, "another clean text without id"), (4, None), (5, "the heron waits")]
    leaked = [(None, f"before {ITEM} after"), (2, ITEM.upper()), (6, " ".join(halves))]
    found = corpus_pipeline.drop_leaked_benchmarks(spark, _documents(spark, clean + leaked), str(tmp_path))
    assert _kept(found) == Counter(clean)


def test_common_lines_go_and_other_columns_stay(spark):
    rows = [(k, f"All rights reserved\nown line {k}") for k in range(10)] + [(20, "rights\n"), (None, None)]
    docs = _documents(spark, rows)
    found = corpus_pipeline.drop_common_lines(spark, docs, "")
    assert found.columns == docs.columns
    assert _kept(found) == Counter([(k, f"own line {k}") for k in range(10)] + [(20, "rights\n"), (None, "")])
    assert {(r.key, r.key2, r["_doc"], r["_common"]) for r in found.collect()} == {("a", "b", 7, "c")}
    assert all(r.n_chars == len(r.text) for r in found.collect())
    assert line_dedup.drop_common_lines(docs).columns == [*docs.columns, "n_lines", "n_dropped"]


def test_repeated_rows_share_their_epochs_in_the_mix(spark):
    rows = [(k // 3, " ".join(PLAIN[:5 + k // 3])) for k in range(90)]
    docs = mixing.with_domain(_documents(spark, rows))
    found = mixing.mix_sources(docs, share=0.5).collect()
    assert {r.key for r in found} == {"a"}
    epochs = {}
    for row in found:
        assert epochs.setdefault((row.doc_id, row.text), row.epochs) == row.epochs
    total = sum(len(text.split()) for _, text in rows)
    assert sum(r.n_tokens * r.epochs for r in found) == pytest.approx(total / 2, rel=0.15)


def test_whole_run(spark, tmp_path):
    """Every stage removes just what it is for."""
    # All words are made up for this test; the insult "zorgface" stands for toxic language.
    toxic = set(range(0, 240, 4))
    word = lambda n: "".join("bdfgklmnpr"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(n))
    rows = [(k, " ".join(word((k * 7 + j * j) % 613) for j in range(30)) + (" you zorgface" if k in toxic else ""))
            for k in range(240)]
    rows += [(300, rows[1][1]), (301, f"{ITEM} {ITEM}"), (None, ITEM)]
    menu = "home news contact"
    docs = [(i, f"{text}\n{menu}", "en", f"web{k % 4}", len(text)) for k, (i, text) in enumerate(rows)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k in toxic)) for k in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = {i: text for i, text in rows[:240] if i not in toxic}
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert found and all(clean[row.doc_id] == row.text for row in found)
    assert sum(row.n_tokens * row.epochs for row in found) == pytest.approx(30 * len(clean) / 2, rel=0.05)
