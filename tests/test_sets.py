"""Bitmap word tables, Bloom filters and payload chunks against Python sets and bytes."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sievekit.functions.hashing import member_key
from sievekit.operators import bitmaps as bm
from sievekit.operators import bloom as bf

from . import brute

EDGE = [0, 1, 62, 63, 64, 65, 127, 128, 4095, 2 ** 32 + 5, 2 ** 42]
positions = st.sets(st.one_of(st.sampled_from(EDGE), st.integers(0, 300)), max_size=25)
SETTINGS = dict(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _members(spark, sets: dict):
    rows = [(k, p) for k, ps in sets.items() for p in ps]
    return spark.createDataFrame(rows, "set_id string, pos long")


def _words(df) -> dict:
    out = {}
    for r in df.collect():
        out.setdefault(r.set_id, {})[r.word_idx] = r.word
    return out


@settings(**SETTINGS)
@given(positions, positions)
def test_set_algebra_matches_python(spark, a, b):
    left = bm.build_bitmaps(_members(spark, {"s": a}))
    right = bm.build_bitmaps(_members(spark, {"s": b}))
    for op, want in [("and", a & b), ("or", a | b), ("xor", a ^ b), ("andnot", a - b)]:
        got = _words(bm.combine_bitmaps(left, right, op)).get("s", {})
        assert got == brute.words_of(want), op


@settings(**SETTINGS)
@given(positions)
def test_members_text_stats_round_trip(spark, a):
    members = _members(spark, {"s": a, "t": set()}).unionByName(
        spark.createDataFrame([("e", None), ("e", -3), ("s", None)], "set_id string, pos long"))
    words = bm.build_bitmaps(members)
    assert {r.pos for r in bm.bitmap_members(words).collect()} == a
    names = bm.set_names(members)
    text = {r.set_id: r.text for r in bm.bitmap_text(words, names).collect()}
    assert text["s"] == "{" + ", ".join(str(p) for p in sorted(a)) + "}"
    assert text["e"] == "{}"
    stats = {r.set_id: r for r in bm.bitmap_stats(words, names).collect()}
    assert stats["s"].cardinality == len(a) and stats["s"].is_empty == (not a)
    assert stats["s"].length == (max(a) + 1 if a else 0)
    assert stats["s"].words == len({p // 64 for p in a})
    assert stats["e"].is_empty and stats["e"].length == 0


@settings(**SETTINGS)
@given(st.lists(st.tuples(st.integers(0, 400), st.integers(-5, 200)), max_size=8))
def test_ranges_match_python(spark, ranges):
    rows = [(i, "r", s, s + n) for i, (s, n) in enumerate(ranges)]
    df = spark.createDataFrame(rows, "range_id long, set_id string, range_start long, range_end long")
    want = set()
    for _, _, s, e in rows:
        want |= set(range(s, e))
    assert _words(bm.bitmaps_from_ranges(df)).get("r", {}) == brute.words_of(want)


@settings(**SETTINGS)
@given(positions, st.lists(st.integers(0, 300), max_size=10))
def test_nearest_bits_match_python(spark, a, probes):
    members = _members(spark, {"s": a})
    probe_rows = [(i, "s", p) for i, p in enumerate(probes + [0, 63, 64, 2 ** 42])]
    probe_rows += [(1000, "none", 5), (1001, "s", None)]
    probes_df = spark.createDataFrame(probe_rows, "probe_id long, set_id string, pos long")

    def expect(p, s, direction, state):
        ps = a if s == "s" else set()
        if state == "set":
            c = [x for x in ps if (x >= p if direction == "next" else x <= p)]
            return (min(c) if direction == "next" else max(c)) if c else -1
        x = p
        while x in ps:
            x += 1 if direction == "next" else -1
        return x

    for direction in ("next", "previous"):
        for state in ("set", "clear"):
            got = {r.probe_id: r.result for r in
                   bm.nearest_bit(probes_df, members, direction, state).collect()}
            want = {i: expect(p, s, direction, state) for i, s, p in probe_rows if p is not None}
            assert got == want, (direction, state)


def test_updates_match_replay(spark):
    rng = random.Random(7)
    members = {"a": {1, 2, 63, 64}, "b": {5}, "Ab": {5}}
    updates, t = [], 0
    for uid in range(300):
        s = rng.choice(["a", "b", "Ab", "new"])
        op = rng.choice(["set", "clear", "flip", "flip", "set", "clear_all"] if uid % 40 == 0
                        else ["set", "clear", "flip"])
        t += rng.choice([0, 1])
        updates.append((uid, s, None if op == "clear_all" else rng.choice([1, 2, 63, 64, 65, 127]), op, t))
    state = {k: set(v) for k, v in members.items()}
    for uid, s, p, op, at in sorted(updates, key=lambda u: (u[4], u[0])):
        cur = state.setdefault(s, set())
        if op == "set":
            cur.add(p)
        elif op == "clear":
            cur.discard(p)
        elif op == "flip":
            cur ^= {p}
        else:
            cur.clear()
    import datetime as dt
    base = dt.datetime(2026, 1, 1)
    upd = spark.createDataFrame([(u, s, p, op, base + dt.timedelta(seconds=at)) for u, s, p, op, at in updates],
                                "update_id long, set_id string, pos long, op string, applied_at timestamp")
    got = _words(bm.apply_bit_updates(_members(spark, members), upd))
    assert got == {k: brute.words_of(v) for k, v in state.items() if v}


def test_overlaps_and_equal_sets(spark):
    sets = {"a": {1, 2, 3}, "b": {3, 4}, "c": {1, 2, 3}, "d": set(), "e": {100}, "f": set()}
    members = _members(spark, sets).unionByName(
        spark.createDataFrame([("d", None), ("f", -1)], "set_id string, pos long"))
    pairs = {(r.set_a, r.set_b): (r.common, r.size_a, r.size_b)
             for r in bm.pairwise_overlaps(members).collect()}
    want = {(x, y): (len(sets[x] & sets[y]), len(sets[x]), len(sets[y]))
            for x in sets for y in sets if x < y and sets[x] & sets[y]}
    assert pairs == want
    groups = {r.set_id: r.group_id for r in bm.group_equal_sets(members).collect()}
    assert groups == {"a": "a", "c": "a", "d": "d", "f": "d"}


def test_equal_fingerprints_merge_no_different_sets(spark):
    sets = {"a": {1, 2}, "b": {1}, "c": {1, 2}, "d": {1, 2, 300}, "e": {1}, "f": {7}, "g": {1}}
    found = bm.group_equal_sets(_members(spark, sets), fingerprint=F.max(F.lit("all alike")))
    assert {r.set_id: r.group_id for r in found.collect()} == {"a": "a", "c": "a", "b": "b", "e": "b", "g": "b"}


def test_nearest_members_far_apart(spark):
    """Probes whose neighbours lie many levels of the lookup's tree away."""
    rng = random.Random(11)
    held = {0, 5, 2 ** 17, 2 ** 33 + 1, 2 ** 49, 2 ** 62 + 3} | {2 ** 40 + k for k in range(3)}
    probes = [0, 1, 6, 2 ** 17 - 1, 2 ** 62 + 3, 2 ** 62 + 4, 2 ** 63 - 1] + [rng.randrange(2 ** rng.randint(1, 63)) for _ in range(60)]
    frame = spark.createDataFrame([(i, "s", p) for i, p in enumerate(probes)] + [(900, "none", 9)], "probe_id long, set_id string, pos long")
    for direction, best in (("next", lambda p: min((x for x in held if x >= p), default=-1)),
                            ("previous", lambda p: max((x for x in held if x <= p), default=-1))):
        got = {r.probe_id: r.result for r in bm.nearest_bit(frame, _members(spark, {"s": held}), direction, "set").collect()}
        assert got == {i: best(p) for i, p in enumerate(probes)} | {900: -1}


def test_filter_members(spark):
    members = _members(spark, {"s": {0, 63, 64, 2 ** 40}})
    probes = spark.createDataFrame(
        [(1, "s", 63), (2, "s", 62), (3, "s", 2 ** 40), (4, "t", 0), (5, "s", None), (6, "s", -1)],
        "probe_id long, set_id string, pos long")
    words = bm.build_bitmaps(members)
    assert {r.probe_id for r in bm.filter_members(probes, words).collect()} == {1, 3}
    assert {r.probe_id for r in bm.filter_members(probes, words, negate=True).collect()} == {2, 4, 6}


def test_bloom_properties(spark):
    keys = [(f"s{i % 7}", i * 13) for i in range(2000)]
    df = spark.createDataFrame(keys, "set_id string, pos long")
    key = member_key(F.col("set_id"), F.col("pos"))
    small = bf.build_bloom(df, key, 64)
    assert small.words.count() == 1
    big = bf.build_bloom(df, key, 1 << 20)
    assert bf.might_contain(df, big, key).count() == len(keys)
    halves = [bf.build_bloom(df.where(F.col("pos") % 2 == r), key, 1 << 20) for r in (0, 1)]
    merged = _words(bf.merge_blooms(*halves).words.withColumn("set_id", F.lit("x")))
    assert merged == _words(big.words.withColumn("set_id", F.lit("x")))
    grouped = bf.merge_groups(bf.build_bloom(df, key, 1 << 20, by=["set_id"]))
    assert _words(grouped.words.withColumn("set_id", F.lit("x"))) == merged
    with pytest.raises(ValueError):
        bf.merge_blooms(small, big)
    outsiders = spark.createDataFrame([(f"z{i}", i) for i in range(5000)], "set_id string, pos long")
    passed = bf.might_contain(outsiders, big, key).count()
    rate = 1 - math.exp(-len(keys) / (1 << 20))
    assert passed / 5000 <= rate + 0.01


def test_first_seen_properties(spark):
    import datetime as dt
    base = dt.datetime(2026, 1, 1)
    rows = [(f"s{i % 5}", i % 300, base + dt.timedelta(minutes=i)) for i in range(900)]
    df = spark.createDataFrame(rows, "set_id string, pos long, added_at timestamp")
    first = {}
    for s, p, t in rows:
        first[(s, p)] = min(first.get((s, p), t), t)
    key = member_key(F.col("set_id"), F.col("pos"))
    for bits in (1 << 20, 512):
        got = bf.first_seen(df, ["set_id", "pos"], "added_at", key, bits).collect()
        assert len({(r.set_id, r.pos) for r in got}) == len(got)
        for r in got:
            assert first[(r.set_id, r.pos)] == r.added_at
        k = len(first)
        assert len(got) >= k * (1 - (1 - math.exp(-k / bits) + 0.01)) or bits == 512
