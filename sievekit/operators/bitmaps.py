"""Integer sets stored as tables of 64-bit words.

A set of non-negative ``long`` positions is held as one row per non-zero word:
``(set_id, word_idx, word)``, where position ``p`` is bit ``p mod 64`` of the word
``p div 64``. Bit 63 makes a word negative. Sets are unbounded, sparse and any
number of them live in one table, so one hot set spreads over many word keys
instead of one task.

Set algebra is a join on ``(set_id, word_idx)`` followed by bitwise operators;
aggregation into words uses ``bit_or`` with map-side combining.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import bits as B
from ..session import join_small, materialize

KEY = "set_id"
# Words of a range that one row may expand to.
RANGE_BLOCK = 1 << 16


def valid_members(df: DataFrame, key: str = KEY, pos: str = "pos") -> DataFrame:
    """Rows with a non-null, non-negative position, as ``(set_id, pos)``."""
    return df.where(F.col(pos).isNotNull() & (F.col(pos) >= 0)).select(
        F.col(key).alias(KEY), F.col(pos).alias("pos"))


def distinct_members(df: DataFrame, key: str = KEY, pos: str = "pos") -> DataFrame:
    return valid_members(df, key, pos).distinct()


def build_bitmaps(df: DataFrame, key: str = KEY, pos: str = "pos") -> DataFrame:
    """Aggregate membership rows into word form; repeats and invalid positions add nothing."""
    m = valid_members(df, key, pos)
    return m.groupBy(KEY, B.word_index(F.col("pos")).alias("word_idx")).agg(
        F.bit_or(B.single_bit(B.bit_index(F.col("pos")))).alias("word"))


def bitmaps_from_ranges(df: DataFrame, key: str = KEY, start: str = "range_start",
                        end: str = "range_end") -> DataFrame:
    """Union of half-open ranges ``[start, end)`` per set, in word form.

    A null, equal or smaller end adds nothing. Each range becomes one row per word
    it touches, with the first and last word masked. Long ranges are first cut into
    blocks of words, which are spread over tasks before they are expanded.
    """
    r = df.where(F.col(end).isNotNull() & F.col(start).isNotNull() & (F.col(end) > F.col(start)))
    first_w = B.word_index(F.col(start).cast("long"))
    last_w = B.word_index(F.col(end).cast("long") - 1)
    blocks = r.select(
        F.col(key).alias(KEY), F.col(start).alias("lo"), (F.col(end) - 1).alias("hi"), last_w.alias("last"),
        F.explode(F.sequence(first_w, last_w, F.lit(RANGE_BLOCK).cast("long"))).alias("block"),
    ).repartition(KEY, "block")
    spans = blocks.select(KEY, "lo", "hi", F.explode(F.sequence(
        "block", F.least("last", F.col("block") + (RANGE_BLOCK - 1)))).alias("word_idx"))
    lo_bit = F.when(F.col("word_idx") == B.word_index(F.col("lo")), B.bit_index(F.col("lo"))).otherwise(0)
    hi_bit = F.when(F.col("word_idx") == B.word_index(F.col("hi")), B.bit_index(F.col("hi"))).otherwise(63)
    return spans.groupBy(KEY, "word_idx").agg(F.bit_or(B.bits_between(lo_bit, hi_bit)).alias("word"))


def _nonzero(df: DataFrame) -> DataFrame:
    return df.where(F.col("word") != 0)


def combine_bitmaps(left: DataFrame, right: DataFrame, op: str) -> DataFrame:
    """Per set and word: ``and``, ``or``, ``xor`` or ``andnot`` (left minus right).

    ``and`` keeps names present on both sides, ``andnot`` those on the left, the
    others every name. Zero words are dropped, so an empty result has no rows.
    """
    keys = [KEY, "word_idx"]
    lw = left.select(*keys, F.col("word").alias("lw"))
    rw = right.select(*keys, F.col("word").alias("rw"))
    zero = B.lit_long(0)
    if op == "and":
        j = lw.join(rw, keys, "inner")
        word = F.col("lw").bitwiseAND(F.col("rw"))
    elif op == "or":
        j = lw.join(rw, keys, "full")
        word = F.coalesce("lw", zero).bitwiseOR(F.coalesce("rw", zero))
    elif op == "xor":
        j = lw.join(rw, keys, "full")
        word = F.coalesce("lw", zero).bitwiseXOR(F.coalesce("rw", zero))
    elif op == "andnot":
        j = lw.join(rw, keys, "left")
        word = F.col("lw").bitwiseAND(B.invert(F.coalesce("rw", zero)))
    else:
        raise ValueError(f"unknown set operation {op!r}; use and, or, xor or andnot")
    return _nonzero(j.select(*keys, word.alias("word")))


def apply_bit_updates(members: DataFrame, updates: DataFrame) -> DataFrame:
    """Final sets after a change log, in word form.

    Changes apply in order of ``(applied_at, update_id)``: ``set`` adds a position,
    ``clear`` removes it, ``flip`` toggles it and ``clear_all`` empties the set. A
    position's state is fixed by its last absolute event (set, clear or the set's
    last clear_all) and the parity of the flips after it, so no per-position history
    is ever collected. A set named only by changes starts empty.
    """
    order = F.struct("applied_at", "update_id")
    clears = (
        updates.where(F.col("op") == "clear_all")
        .groupBy(KEY).agg(F.max(order).alias("last_clear"))
    )
    pos_ops = updates.where(F.col("op").isin("set", "clear", "flip")
                            & F.col("pos").isNotNull() & (F.col("pos") >= 0))
    pos_ops = join_small(pos_ops.withColumn("at", order), clears, KEY, "left").where(
        F.col("last_clear").isNull() | (F.col("at") > F.col("last_clear")))
    absolute = F.when(F.col("op") != "flip", F.struct(F.col("at"), (F.col("op") == "set").alias("on")))
    per_pos = Window.partitionBy(KEY, "pos")
    state = (
        pos_ops.withColumn("last_abs", F.max(absolute).over(per_pos))
        .groupBy(KEY, "pos")
        .agg(
            F.first("last_abs").alias("last_abs"),
            F.max(F.col("last_clear").isNotNull()).alias("cleared"),
            F.sum(F.when((F.col("op") == "flip") & (F.col("last_abs").isNull()
                                                    | (F.col("at") > F.col("last_abs.at"))), 1)
                  .otherwise(0)).alias("flips"),
        )
    )
    initial = join_small(distinct_members(members).withColumn("member", F.lit(True)),
                         clears, KEY, "left")
    both = initial.join(state, [KEY, "pos"], "full")
    base = (
        F.when(F.col("last_abs").isNotNull(), F.col("last_abs.on"))
        .when(F.coalesce("cleared", F.lit(False)) | F.col("last_clear").isNotNull(), F.lit(False))
        .otherwise(F.coalesce("member", F.lit(False)))
    )
    odd = F.coalesce(F.col("flips"), F.lit(0)) % 2 == 1
    final = both.where(base != odd).select(KEY, "pos")
    return build_bitmaps(final)


def filter_members(probes: DataFrame, bitmaps: DataFrame, negate: bool = False,
                   key: str = KEY, pos: str = "pos") -> DataFrame:
    """Probe rows whose position is in (or, with ``negate``, not in) the named set.

    Rows with a null position are dropped either way; a name without members is
    the empty set.
    """
    p = probes.where(F.col(pos).isNotNull()).withColumn("_w", B.word_index(F.col(pos)))
    words = bitmaps.select(F.col(KEY).alias("_k"), F.col("word_idx").alias("_w2"), "word")
    cond = ((p[key] == words["_k"]) & (p["_w"] == words["_w2"])
            & B.has_bit(words["word"], B.bit_index(p[pos])) & (p[pos] >= 0))
    return p.join(words, cond, "left_anti" if negate else "left_semi").drop("_w")


def bitmap_members(bitmaps: DataFrame) -> DataFrame:
    """Expand word form back to one ``(set_id, pos)`` row per member."""
    return bitmaps.select(KEY, F.explode(B.member_positions(F.col("word_idx"), F.col("word"))).alias("pos"))


def set_names(df: DataFrame, key: str = KEY) -> DataFrame:
    return df.select(F.col(key).alias(KEY)).distinct()


def bitmap_stats(bitmaps: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Per set: cardinality, emptiness, highest member plus one (0 if empty), words used.

    ``names`` lists sets that must appear even when empty.
    """
    stats = bitmaps.groupBy(KEY).agg(
        F.sum(F.bit_count("word")).cast("long").alias("cardinality"),
        F.max(F.col("word_idx") * 64 + B.highest_bit(F.col("word")) + 1).cast("long").alias("length"),
        F.count("*").cast("long").alias("words"),
    )
    if names is not None:
        stats = names.join(stats, KEY, "left")
    zero = F.lit(0).cast("long")
    return stats.select(
        KEY,
        F.coalesce("cardinality", zero).alias("cardinality"),
        (F.coalesce("cardinality", zero) == 0).alias("is_empty"),
        F.coalesce("length", zero).alias("length"),
        F.coalesce("words", zero).alias("words"),
    )


def bitmap_text(bitmaps: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Each set as ascending text ``{1, 2, 5}``; ``{}`` when empty.

    Each word renders its own piece on the executors; the pieces of a set are then
    joined in word order.
    """
    pieces = bitmaps.select(
        KEY, "word_idx",
        F.array_join(F.transform(B.member_positions(F.col("word_idx"), F.col("word")),
                                 lambda p: p.cast("string")), ", ").alias("piece"),
    )
    texts = pieces.groupBy(KEY).agg(
        F.expr("listagg(piece, ', ') WITHIN GROUP (ORDER BY word_idx)").alias("body"))
    if names is not None:
        texts = names.join(texts, KEY, "left")
    return texts.select(KEY, F.concat(F.lit("{"), F.coalesce("body", F.lit("")), F.lit("}")).alias("text"))


def pairwise_overlaps(members: DataFrame) -> DataFrame:
    """Pairs of sets sharing members: ``(set_a, set_b, common, size_a, size_b)``.

    Positions are first grouped by their signature, the sorted set of names that
    hold them, and only the distinct signatures (with their position counts) are
    expanded into pairs. Positions held by a single set never produce a pair, and
    pair counts are combined map-side before the shuffle.
    """
    m = distinct_members(members)
    signatures = (
        m.groupBy("pos").agg(F.array_sort(F.collect_set(KEY)).alias("sets"))
        .where(F.size("sets") > 1)
        .groupBy("sets").agg(F.count("*").alias("n_pos"))
    )
    pairs = (
        signatures.select(F.posexplode("sets").alias("i", "set_a"), "sets", "n_pos")
        .select("set_a", F.explode(F.slice("sets", F.col("i") + 2, F.size("sets"))).alias("set_b"),
                "n_pos")
        .groupBy("set_a", "set_b").agg(F.sum("n_pos").cast("long").alias("common"))
    )
    sizes = m.groupBy(KEY).agg(F.count("*").cast("long").alias("size"))
    sa = sizes.select(F.col(KEY).alias("set_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col(KEY).alias("set_b"), F.col("size").alias("size_b"))
    return pairs.join(sa, "set_a").join(sb, "set_b").select("set_a", "set_b", "common", "size_a", "size_b")


def overlapping_sets(members: DataFrame) -> DataFrame:
    """Unordered pairs of different sets that share at least one member."""
    return pairwise_overlaps(members).select("set_a", "set_b")


def _fingerprint_part(seed: int) -> Column:
    return F.sum(F.xxhash64(F.col("word_idx"), F.col("word"), F.lit(seed)).bitwiseAND(B.lit_long(0xFFFFFFFF)))


def _led(sets: DataFrame) -> DataFrame:
    """Sets that are not the least name of their ``part``, with that name and its number of words."""
    leaders = sets.groupBy("part").agg(F.min(F.struct(KEY, "n_words")).alias("leader"), F.count("*").alias("n")).where("n > 1")
    return sets.join(leaders, "part").where(F.col(KEY) != F.col("leader.set_id")).select(
        KEY, "n_words", F.col("leader.set_id").alias("group_id"), F.col("leader.n_words").alias("n_leader"))


def group_equal_sets(members: DataFrame, fingerprint: Column | None = None) -> DataFrame:
    """``(set_id, group_id)`` for every set equal to another; group_id is the least name.

    A fingerprint of each set's words proposes groups (by default their number and two 32-bit
    hash sums). Every set is then compared word by word with the least name of its group.
    Those that differ from it are grouped among themselves and compared again, so a
    fingerprint that different sets share costs a round but never merges them. No set is
    ever gathered into one value. Sets without valid members are empty and equal one another.
    """
    if fingerprint is None:
        fingerprint = F.concat_ws(" ", F.count("*"), _fingerprint_part(1), _fingerprint_part(2))
    prints = build_bitmaps(members).groupBy(KEY).agg(F.count("*").alias("n_words"), fingerprint.alias("part"))
    sets = materialize(set_names(members).join(prints, KEY, "left").fillna({"n_words": 0, "part": ""}))
    equal = [_led(sets.where("n_words = 0")).select(KEY, "group_id")]
    led = materialize(_led(sets.where("n_words > 0")))
    if not led.isEmpty():
        compared = led.select(KEY).unionByName(led.select(F.col("group_id").alias(KEY))).distinct()
        words = materialize(build_bitmaps(members.join(compared, KEY, "left_semi")))
    while not led.isEmpty():
        leaders = words.withColumnRenamed(KEY, "group_id").join(led.select("group_id").distinct(), "group_id")
        same = materialize(led.join(words, KEY).join(leaders, ["group_id", "word_idx", "word"])
                           .groupBy(KEY, "group_id", "n_words", "n_leader").count()
                           .where("count = n_words and count = n_leader").select(KEY, "group_id"))
        equal.append(same)
        led = materialize(_led(led.join(same, KEY, "left_anti").withColumnRenamed("group_id", "part")))
    found = reduce(DataFrame.unionByName, equal)
    return found.unionByName(found.select(F.col("group_id").alias(KEY), "group_id").distinct())


# A bucket spans 2 to this power positions, or buckets of the level below: no window of the
# as-of lookup holds more keys than that, so a hot set is spread over many tasks.
ASOF_BUCKET_BITS = 16


def _nearest_edge(rows: DataFrame, nxt: bool, strict: bool) -> DataFrame:
    """Rows without an ``edge``, with the nearest one on the wanted side in their bucket as ``found``.

    Rows are sorted so that the wanted edge always lies behind: a frame that grows from the
    start is kept up in one pass, one that shrinks towards the end is not.
    """
    at = F.col("at").desc() if nxt else F.col("at").asc()
    is_edge = F.col("edge").isNotNull().cast("int")
    window = (Window.partitionBy(KEY, "bucket").orderBy(at, is_edge if strict else -is_edge)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("bucket", F.shiftright(F.col("at"), ASOF_BUCKET_BITS))
    return rows.withColumn("found", F.last("edge", ignorenulls=True).over(window)).where(F.col("edge").isNull()).drop("edge")


def asof_lookup(keys: DataFrame, queries: DataFrame, direction: str) -> DataFrame:
    """For each query ``(qid, set_id, t)``: the least key ``>= t`` (``next``) or the
    greatest key ``<= t`` (``previous``) of the same set, or null.

    Keys and queries meet in windows per set and bucket. Above the keys stands a tree of
    summaries: each level holds the outermost key of every non-empty bucket below, again in
    buckets. Buckets whose queries stay open look for the nearest other bucket one level up,
    until none is open or the top is reached.
    """
    nxt = direction == "next"
    if not nxt and direction != "previous":
        raise ValueError("direction must be 'next' or 'previous'")
    edges = keys.select(KEY, F.col("k").alias("at"), F.col("k").alias("edge"))
    wanted = queries.select(KEY, F.col("t").alias("at"), "qid")
    level = materialize(_nearest_edge(edges.unionByName(wanted, allowMissingColumns=True), nxt, strict=False))
    levels, bits = [level], 63 - ASOF_BUCKET_BITS
    while bits > 0:
        still_open = level.where(F.col("found").isNull()).select(KEY, F.col("bucket").alias("at")).distinct()
        if still_open.isEmpty():
            break
        outermost = F.min("edge") if nxt else F.max("edge")
        edges = edges.groupBy(KEY, F.shiftright(F.col("at"), ASOF_BUCKET_BITS).alias("at")).agg(outermost.alias("edge"))
        level = materialize(_nearest_edge(edges.unionByName(still_open, allowMissingColumns=True), nxt, strict=True))
        levels.append(level)
        bits -= ASOF_BUCKET_BITS
    while len(levels) > 1:
        above = levels.pop().select(KEY, F.col("at").alias("bucket"), F.col("found").alias("far"))
        below = levels.pop()
        levels.append(below.join(above, [KEY, "bucket"], "left").withColumn("found", F.coalesce("found", "far")).drop("far"))
    return levels[0].select("qid", "found")


def _run_edges(m: DataFrame, side: str) -> DataFrame:
    """Members that end (``side='end'``) or start (``'start'``) a run of consecutive members."""
    step = 1 if side == "end" else -1
    neighbours = m.select(KEY, (F.col("pos") - step).alias("pos"))
    return m.join(neighbours, [KEY, "pos"], "left_anti")


def nearest_bit(probes: DataFrame, members: DataFrame, direction: str, state: str) -> DataFrame:
    """Per probe with a non-negative position: the nearest member (``state='set'``) or
    non-member (``state='clear'``) at or after (``next``) or at or before
    (``previous``) the position in the named set; -1 when there is none.

    Clear bits come from runs: a member probe's next non-member is one past the
    end of its run, found as the next run end; its previous non-member is one
    before the previous run start, which is -1 for a run starting at 0.
    """
    m = distinct_members(members)
    q = probes.where(F.col("pos").isNotNull() & (F.col("pos") >= 0)).select(
        F.col("probe_id").alias("qid"), KEY, F.col("pos").alias("t"))
    if state == "set":
        found = asof_lookup(m.select(KEY, F.col("pos").alias("k")), q, direction)
        return found.select(F.col("qid").alias("probe_id"),
                            F.coalesce("found", F.lit(-1).cast("long")).alias("result"))
    if state != "clear":
        raise ValueError("state must be 'set' or 'clear'")
    hit = q.join(m.select(KEY, F.col("pos").alias("t")), [KEY, "t"], "left_semi")
    miss = q.join(m.select(KEY, F.col("pos").alias("t")), [KEY, "t"], "left_anti")
    edges = _run_edges(m, "end" if direction == "next" else "start")
    found = asof_lookup(edges.select(KEY, F.col("pos").alias("k")), hit, direction)
    shift = 1 if direction == "next" else -1
    inside = found.select(F.col("qid").alias("probe_id"), (F.col("found") + shift).alias("result"))
    outside = miss.select(F.col("qid").alias("probe_id"), F.col("t").alias("result"))
    return inside.unionByName(outside)


def merge_increment(stored: DataFrame, increment: DataFrame) -> DataFrame:
    """Upsert an increment's words into a stored word table by ``(set_id, word_idx)``.

    The merge is an OR, so merging the same increment again changes nothing.
    """
    return combine_bitmaps(stored, increment, "or")
