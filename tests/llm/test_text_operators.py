"""The text operators against plain-Python versions, over small rows with odd ones among them."""

import math
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sievekit.llm import (decontaminate, html_text, line_dedup, mixing, repeated_phrases,
                          secret_scan, shingle_join, toxicity)
from sievekit.llm.components import Forest, connected_components
from sievekit.session import read_table

SCHEMA = "doc_id long, text string, lang string, source string, seed int, keys string, row string"
PASSAGE = " ".join(f"passage{k}" for k in range(40))


@pytest.fixture(scope="module")
def texts():
    long_text = " ".join(f"w{k % 997}" for k in range(30_000))
    edited = PASSAGE.replace("passage20", "changed")
    lines = [(100 + k, f"Shared NOTICE \nown line {k}\n\nend {k % 3}") for k in range(12)]
    return [(1, f"start {PASSAGE} end one"), (2, f"{PASSAGE}"), (2, f"{PASSAGE}"), (3, None), (4, ""), (5, "  \n\t "),
            (6, long_text), (7, long_text + " tail"), (8, edited), (None, PASSAGE), (9, "ab ab ab ab ab ab ab ab ab ab ab ab ab ab ab"),
            (10, "Größe und ÀÉ x\x85y"), (11, "short one"), (12, "Short ONE"), *lines]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns with names that the operators use themselves ride along.
    rows = [(i, t, None if k % 5 == 0 else "en", f"src{k % 4}", 1, "x", None) for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _tokens(text, lower=False):
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def _ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is not None, x) for x in r))


def test_repeated_phrases(docs, texts):
    first = {}
    for i, text in texts:
        words = _tokens(text)
        for k in range(len(words) - 12):
            if i is not None:
                phrase = tuple(words[k:k + 13])
                first[phrase] = min(i, first.get(phrase, i))
    want = []
    for i, text in texts:
        words = _tokens(text)
        gone = {j for k in range(len(words) - 12) if i is not None and first[tuple(words[k:k + 13])] < i for j in range(k, k + 13)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        want.append((i, kept, len(words), len(gone)))
    assert _ordered(repeated_phrases.drop_repeated_phrases(docs).collect()) == _ordered(want)


def test_phrases_are_found_across_batches_of_one_seed():
    words = [b"w%d" % k for k in range(20)]
    shard = repeated_phrases.PhraseShard(13)
    assert shard.repeated([7], [1], [b" ".join(words[:15])]) == [[]]
    assert shard.repeated([7, 8], [2, 3], [b" ".join(words[1:16]), b" ".join(words[7:])]) == [[0, 1], []]


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_documents(docs, texts, size, percent):
    sets = []
    for i, text in texts:
        words = _tokens(text, lower=True)
        sets.append((i, {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()))
    forest = Forest()
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and i is not None and j is not None and 100 * len(a & b) >= percent * len(a | b):
                forest.link(i, j)
    want = [(i, len(s), None if i is None else forest.root(i)) for i, s in sets]
    assert _ordered(shingle_join.similar_documents(docs, size, percent).collect()) == _ordered(want)


def test_common_lines(docs, texts):
    key = lambda line: line.encode().strip(b" \t\n\x0b\x0c\r").lower()
    holders = {}
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    want = []
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or len(holders[key(line)]) < 10]
        want.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = line_dedup.drop_common_lines(docs, 10)
    assert got.columns[:7] == docs.columns
    assert _ordered(got.select("doc_id", "text", "n_lines", "n_dropped").collect()) == _ordered(want)


def test_benchmark_leaks(spark, docs):
    halves = PASSAGE.split()
    swapped = " ".join(halves[20:] + ["and"] + halves[:20])
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(50, swapped), (51, " ".join(halves[:20]))], "doc_id long, text string"))
    items = spark.createDataFrame([(1, PASSAGE.upper()), (2, "never seen words here at all"), (3, None), (4, ""), (5, "short one")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(more, items).collect()}
    assert got == {(1, 1), (2, 1), (8, 1), (None, 1), (50, 1), (11, 5), (12, 5)}


def test_benchmark_leaks_in_short_pieces(spark):
    words = PASSAGE.split()
    pieces = [words[k:k + 4] for k in range(0, 40, 4)]
    changed = ["other" if k % 5 == 4 else w for k, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(w for p in pieces[::-1] for w in p)), (2, " ".join(changed)),
                                  (3, " ".join(words[:30]))], "doc_id long, text string")
    items = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    assert {(r.doc_id, r.n_covered) for r in decontaminate.benchmark_leaks(docs, items).collect()} == {(1, 40), (2, 32)}


def test_mix_reaches_the_weights(spark):
    rows = [(k, "w " * (1 + k % 7), "en" if k % 2 else None, f"src{k % 3}", "web" if k % 5 else "news") for k in range(6_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, domain string")
    weights = spark.createDataFrame([("web", "en", "src0", 3.0)], "domain string, lang string, source string, weight double")
    found = mixing.mix_sources(docs, weights, share=0.6, max_epochs=2)
    leaves = {tuple(r)[:3]: r.n for r in found.groupBy(*mixing.LEVELS).agg(F.sum(F.col("n_tokens") * F.col("epochs")).alias("n")).collect()}
    total = sum(1 + k % 7 for k in range(6_000))
    assert sum(leaves.values()) == pytest.approx(0.6 * total, rel=0.01)
    # Branch "web" weighs 8 of 14, its heavy leaf 3 of those 8, capped at two epochs.
    most = 2 * sum(1 + k % 7 for k in range(6_000) if k % 5 and k % 2 and k % 3 == 0)
    news = 2 * sum(1 + k % 7 for k in range(6_000) if k % 5 == 0)
    web = 0.6 * total - min(news, 0.6 * total * 6 / 14)
    assert leaves["web", "en", "src0"] == pytest.approx(min(most, web * 3 / 8), rel=0.02)


def test_pipeline_mixes_by_domain(spark):
    docs = spark.range(4_000).selectExpr("id AS doc_id", "concat('some words ', id) AS text", "'en' AS lang",
                                         "concat('src', id % 4) AS source", "15L AS n_chars")
    found = corpus_pipeline.mix_sources(spark, docs, "").groupBy("domain").agg(F.sum(F.col("n_tokens") * F.col("epochs")).alias("n"))
    # Half of 12,000 tokens, dealt 1 : 3 : 2 : 0.5.
    want = {"web": 6_000 / 6.5, "books": 18_000 / 6.5, "news": 12_000 / 6.5, "forums": 3_000 / 6.5}
    assert {r.domain: r.n for r in found.collect()} == pytest.approx(want, abs=3)


def test_components(spark):
    links = [(k, k + 1) for k in range(300)] + [(1_000, 2_000), (5, 5), (None, 3)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    assert got == {**{k: 0 for k in range(301)}, 1_000: 1_000, 2_000: 1_000}


def test_toxicity_on_held_out_documents(spark, tables_dirs):
    """Labels of the held-out fold are mostly met, and disguised words are read."""
    d = tables_dirs["sf0.01"]
    docs, labels = read_table(spark, d, "documents"), read_table(spark, d, "labels")
    model = toxicity.fit_toxicity(docs, labels, toxicity.label_fold() != 1)
    held = toxicity.score_toxicity(docs, model).join(labels, "doc_id").where(toxicity.label_fold() == 1).collect()
    clean = [r.toxicity for r in held if r.toxic == 0]
    assert sum(s >= 0.7 for s in clean) <= 0.03 * len(clean)
    # Made-up model and words, only for this test.
    letters = toxicity.letter_model({"clown": 9, "clean": 5, "paper": 8})
    readings = toxicity.TokenReadings(toxicity.ToxicityModel({"clown": 0.9}, 0.1, letters))
    for text in ("a cl0wn here", "c l o w n", "CLOOOWN!", "c.l.o.w.n"):
        assert toxicity.score_text(text, readings) > 0.7
    for text in ("", "clean paper", "c 1 2"):
        assert toxicity.score_text(text, readings) == pytest.approx(0.1)


def test_toxicity_learns_from_all_but_near_copies(spark):
    # Made-up words, only for this test. Texts share most of their words, but fewer than 80%.
    shared = ("the of and to in is was for that with his her not this from they have were been their "
              "which would about there could other after first also into")
    own = lambda k: " ".join(f"{chr(97 + k // 26)}{chr(97 + k % 26)}q{chr(97 + j)}" for j in range(12))
    rows = [(k, f"{shared} {own(k)} {'mudlark' if k % 4 == 0 else ''}", int(k % 4 == 0)) for k in range(48)]
    rows += [(100 + k, f"{shared} {own(50)} oddity {chr(97 + k)}zz", 1) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.drop("text"), F.lit(True))
    assert "mudlark" in model.weights and "oddity" not in model.weights


def test_toxicity_learns_from_every_label(spark):
    # Made-up words, only for this test.
    own = lambda k: " ".join(c + "".join(chr(97 + k // 26 ** p % 26) for p in range(3)) for c in "bdfg")
    rows = [(k, own(k) + " mudlark" * (k % 2), k % 2) for k in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.drop("text"), F.lit(True))
    assert model.weights["mudlark"] == pytest.approx(6_000.5 / 6_001, rel=1e-9)


def test_main_text():
    tree = html_text.trained_tree()
    # A made-up page with the parts that must go.
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies</div><article><h1>Head &amp; line</h1><p>One
      <a href="x>y">link</a> here.<script>var a="</p>";</script><p>Short.<form>Search</form></article>
      <section id="comments"><p>A reader wrote a rather long comment about all of this here.</p></section>
      <footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page, tree) == "Head & line\nOne link here.\nShort."
    assert html_text.main_text("", tree) == html_text.main_text("<p>", tree) == ""


@pytest.mark.parametrize("sizes", [(30, 30, 30, 30), (150, 6, 90), (22, 19, 25, 41), (48,)])
def test_main_text_without_article_tags(sizes):
    # Made-up pages: paragraphs in a plain <div> between linked menus.
    paragraphs = [" ".join(f"word{k}" for k in range(n)) for n in sizes]
    items = "".join(f"<li><a href=/{k}>Menu item</a></li>" for k in range(4))
    menu = "<div>" + "".join(f"<a href=/{k}>Topic</a> " for k in range(20)) + "</div>"
    page = f"<body><ul>{items}</ul>{menu}<div>{''.join(f'<p>{p}</p>' for p in paragraphs)}</div>{menu}</body>"
    assert html_text.main_text(page, html_text.trained_tree()) == "\n".join(paragraphs)


@pytest.mark.parametrize("wrapper,kept", [
    ("<div class='content-sidebar-wrap'><main>", True), ("<div class='page has-sidebar'><article>", True),
    ("<form id=page><div><article>", True), ("<form id=page><div>", True), ("<div class='sidebar-right'><main>", True),
    ("<div><form><main>", True), ("<main><div class=widget><article>", True), ("<div class='content-sidebar-wrap'>", True), ("<div class='sidebar-left'>", False),
    ("<div id=comments><article>", False), ("<div class=widget><article class=related>", False),
    ("<aside><article>", False), ("<div hidden><main>", False)])
def test_main_text_inside_wrappers(wrapper, kept):
    text = " ".join(f"word{k}" for k in range(60))
    page = f"<html><body>{wrapper}<p>{text}</p></body></html>"
    assert html_text.main_text(page, html_text.trained_tree()) == (text if kept else "")


def test_secrets(spark):
    # Invented credentials and look-alikes, made up for this test.
    digest = lambda k: sha256(str(k).encode()).hexdigest()[:40]
    rows = [(digest(k), f"some words {'token = ' if k % 2 else 'commit '}", " more words", "src", k % 2) for k in range(300)]
    findings = spark.createDataFrame(rows, "found string, before string, after string, path string, is_secret int")
    docs = spark.createDataFrame([(1, f"set token = {digest(999)} now", None), (2, f"see commit {digest(998)} now", "src"), (3, None, None)],
                                 "doc_id long, text string, path string")
    assert [(r.doc_id, r.start, r.length) for r in secret_scan.scan_secrets(docs, findings).collect()] == [(1, 12, 40)]


def test_secret_candidates_of_any_length():
    # Invented credentials, made up for this test.
    text = f"password=hunterab, AKIA{'QWER' * 4} then TOKEN = \"{'a9f3' * 300}\" but plain wordswithoutdigits"
    assert [text[a:b] for a, b in secret_scan.candidate_spans(text)] == ["hunterab", "AKIA" + "QWER" * 4, "a9f3" * 300]


@pytest.mark.parametrize("text, found", [
    # Made-up passwords, only for this test.
    ("password=P@ssw0rd!x9 is set", "P@ssw0rd!x9"), ("pwd: Tr0ub4dor&3.", "Tr0ub4dor&3"),
    ("secret =" + " " * 12 + "h0rse#staple", "h0rse#staple"), ("'password': 'a(b),c;d!'", "a(b),c;d!"),
    ("/login?token=ab%21cd&next=home", "ab%21cd"), ("the key: no, wait", None), ("token = ...!!", None)])
def test_named_secrets_may_hold_symbols(text, found):
    assert [text[a:b] for a, b in secret_scan.candidate_spans(text)] == ([found] if found else [])


def test_large_clusters_are_compared_by_size_and_tile(spark, monkeypatch):
    """Texts of many sizes that hang together in one cluster, in tiles far smaller than it."""
    monkeypatch.setattr(shingle_join, "TILE", 7)
    draw = random.Random(6)
    base = [f"w{k}" for k in range(400)]
    rows = []
    for k in range(150):
        words = base[:int(12 * 1.2 ** draw.randint(0, 18))]
        for _ in range(draw.randint(0, max(1, len(words) // 40))):
            words[draw.randrange(len(words))] = f"x{k}"
        rows.append((k, " ".join(words)))
    sets = {k: {tuple(text.split()[i:i + 3]) for i in range(len(text.split()) - 2)} for k, text in rows}
    forest = Forest()
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                forest.link(a, b)
    got = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), size=3).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: forest.root(k) for k in sets}
    assert len({r.component_id for r in got}) > 5


def test_disguised_words_of_any_length_are_restored():
    # Made-up insults: drawn out, spaced out and long.
    letters = toxicity.letter_model({"clown": 50, "the": 500, "own": 40, "cloud": 30, "incomprehensibilitiesandclownery": 20})
    model = toxicity.ToxicityModel({"clown": 0.95, "incomprehensibilitiesandclownery": 0.9}, 0.05, letters)
    score = lambda text: toxicity.score_text(text, toxicity.TokenReadings(model))
    assert score("you cl" + "o" * 70 + "wn") > 0.9
    assert score("c" * 30 + "l" * 30 + "0" * 30 + "wn!") > 0.9
    assert score("oh " + " ".join("incomprehensibilitiesandclownery") + " !") > 0.85
    assert score("the " + "x7" * 5_000) < 0.1


def test_texts_that_share_a_phrase_are_no_candidates(spark, monkeypatch):
    # Made-up words, only for this test. Neighbours in a row of texts share 30 of 100 words; two near copies are among them.
    own = lambda k, n: [f"w{k}x{j}" for j in range(n)]
    rows = [(k, " ".join(own(k, 30) + own(-k, 40) + own(k + 1, 30))) for k in range(1, 60)]
    rows += [(100 + k, rows[k][1].replace(f"w{k + 1}x0 ", "other ", 1)) for k in (7, 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clusters, placed = [], shingle_join._placed
    monkeypatch.setattr(shingle_join, "_placed", lambda found, *rest: clusters.append(found) or placed(found, *rest))
    for crowd in (16, 1):
        monkeypatch.setattr(shingle_join, "CROWD", crowd)
        got = {r.doc_id: r.component_id for r in shingle_join.similar_documents(docs).collect()}
        assert got == {i: {107: 8, 120: 21}.get(i, i) for i, _ in rows}
    assert clusters[0].count() == 4


def test_near_copies_are_found_without_moving_their_words(spark, monkeypatch):
    # Made-up words, only for this test. The second text copies nine tenths of the first, the third half of it.
    words = [f"{a}{b}q" for a in "abcde" for b in "fghijklm"]
    texts = [words, words[:36], words[:20] + [w + "z" for w in words[20:]]]
    docs = spark.createDataFrame([(k, " ".join(ws), 0) for k, ws in enumerate(texts)], "row long, text string, toxic int")
    lists = docs.coalesce(1).mapInArrow(toxicity._word_lists, "row long, toxic int, words array<string>, prints array<int>, bands array<long>")
    # One band for all, so that each is compared with the first.
    lists = toxicity.materialize(lists.withColumn("bands", F.array(F.lit(1).cast("long"))))
    plans, write = [], toxicity.materialize
    monkeypatch.setattr(toxicity, "materialize", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or write(df))
    assert sorted(len(r.words) for r in toxicity.drop_near_copies(lists).collect()) == [40, 40]
    assert plans and not any("words#" in line for plan in plans for line in plan.split("\n") if "Relation" not in line)


def test_only_texts_that_may_be_near_copies_send_their_prints(spark, monkeypatch):
    # Made-up prints, only for this test. The second text equals the first, the third shares nine tenths of it, the last half.
    prints = [range(100), range(100), range(5, 105), range(50, 150)]
    rows = [(k, 0, [str(p) for p in ps], [p * 7_919 for p in ps], [1]) for k, ps in enumerate(prints)]
    texts = spark.createDataFrame(rows, "row long, toxic int, words array<string>, prints array<int>, bands array<long>")
    compared, build = [], toxicity.build_bloom
    monkeypatch.setattr(toxicity, "build_bloom", lambda ids, *rest: compared.append({r.row for r in ids.collect()}) or build(ids, *rest))
    kept = toxicity.drop_near_copies(texts).collect()
    assert sorted(r.words[0] for r in kept) == ["0", "50"]
    assert compared == [{0, 2}]


def test_sets_keep_only_the_parts_that_a_partner_calls_for():
    # Made-up words, only for this test. Sets of 96 shingles link with sets of up to 120, which differ in 24 at most.
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array([1]), "text": pa.array([" ".join(f"w{k}" for k in range(100))])})
    counts = np.zeros(shingle_join.COUNTERS, np.int64)
    found = next(shingle_join._set_rows(5, 80, counts)(iter([batch])))
    assert found["n_shingles"].to_pylist() == [96]
    assert len(found["keys"][0]) == (24 + 5) + (24 + 6)


def test_rows_without_given_ids(spark):
    rows = spark.createDataFrame([(k % 50, [k]) for k in range(100)], "doc_id long, keys array<long>")
    ids = spark.createDataFrame([(k,) for k in (3, 3, 7, 49, 1000)], "doc_id long")
    got = shingle_join.without(rows, ids)
    assert got.columns == rows.columns
    assert sorted(r["keys"][0] for r in got.collect()) == [k for k in range(100) if k % 50 not in (3, 7, 49)]
