"""Hash puzzles solved by generating candidate tables and joining them on digests.

A puzzle row gives an alphabet (``chars``), a word length, the SHA-256 of a secret
word and hint digests. A hint is the digest of the alphabet without one symbol, in
some order; that symbol does not occur in the secret. Instead of enumerating per
row, every candidate space is generated once on the executors and serves every
row that needs it:

* the permutation space of each distinct alphabet (``n!`` rows) resolves hints by
  an equi-join on ``(chars, digest)``;
* the word space of each distinct ``(residual alphabet, length)`` (``r**L`` rows)
  finds secrets by an equi-join on ``(residual, length, digest)``.

Both spaces grow with ``explode``, which stays inside whole-stage code generation: orderings
by one symbol per step, words by a block of symbols per step, so that the length of a word
does not size the plan. The prefixes are spread over the cluster early, so one large space
never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.delimited import code_points
from ..functions.hashing import sha256_hex
from ..session import join_small, materialize


_WS = r"^\s+|\s+$"


# A row of the solver: everything that decides a puzzle row's result, as given.
UNIT = ["puzzle_id", "chars", "length_text", "length", "digest", "hints", "hint_list"]
# Words that one block step adds, at most (one symbol's worth for larger alphabets).
BLOCK_WORDS = 64
# Characters of the longest word that is built; one value can't hold a much longer one.
LONGEST_WORD = 100_000_000
LONGEST = 2**63 - 1


def parsed_length(length_text: Column) -> Column:
    """The word length: the text without outer white space, if a positive integer.

    Lengths above the largest long count as that one, which no word reaches either.
    """
    t = F.regexp_replace(length_text, _WS, "")
    return F.when(t.rlike(r"^0*[1-9][0-9]*$"), F.coalesce(t.try_cast("long"), F.lit(LONGEST)))


def parse_puzzles(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw puzzle rows into typed valid rows and quarantined rows with a reason.

    A row is valid when its length text is a positive integer and its digest is
    present. Valid rows keep every raw column and gain ``length`` and ``hint_list``
    (the non-null hint entries in order, empty when the list is null or empty).
    """
    length = parsed_length(F.col("length_text"))
    reason = (
        F.when(length.isNull(), F.lit("length is not a positive integer"))
        .when(F.col("digest").isNull(), F.lit("digest is missing"))
    )
    typed = raw.withColumn("length", length).withColumn("reason", reason).withColumn(
        "hint_list",
        F.filter(F.coalesce(F.col("hints"), F.array().cast("array<string>")),
                 lambda h: h.isNotNull()),
    )
    valid = typed.where(F.col("reason").isNull()).drop("reason")
    quarantined = typed.where(F.col("reason").isNotNull())
    return valid, quarantined


def solve_units(valid: DataFrame) -> DataFrame:
    """Distinct valid rows, ignoring arrival columns: the unit every solver step works on."""
    return valid.select(*UNIT).distinct()


def spread_partitions(spark) -> int:
    """Partitions to spread generated rows over: every core of the cluster, at least."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism, shuffle)


def _expand(df: DataFrame, steps: int, choices, keys: list[str]) -> DataFrame:
    """Grow ``text`` one symbol per step by exploding the symbols each row may take.

    ``choices(step)`` gives the array to explode at that step, or an array holding a
    single null when the row is already complete. After the third step the prefixes
    are spread over the cluster with an explicit partition count (AQE would merge
    the few small prefix rows into one partition), so one large space is never
    generated by a single task.
    """
    spread = spread_partitions(df.sparkSession)
    kept = [c for c in df.columns if c not in ("text", "rest")]
    for step in range(steps):
        df = _after_choice(df.select("*", F.explode(choices(step)).alias("s")), kept)
        if step == 2:
            df = df.repartition(spread, *keys, "text")
    return df


def _after_choice(df: DataFrame, kept: list[str]) -> DataFrame:
    """One projection per step: extend ``text`` (and shrink ``rest``) by the chosen symbol."""
    chosen = F.col("s").isNotNull()
    grown = [F.when(chosen, F.concat("text", "s")).otherwise(F.col("text")).alias("text")]
    if "rest" in df.columns:
        grown.append(F.when(chosen, F.array_remove("rest", F.col("s")))
                     .otherwise(F.col("rest")).alias("rest"))
    return df.select(*kept, *grown)


def _none() -> Column:
    """An array holding one null: exploding it keeps a finished row unchanged."""
    return F.array(F.lit(None).cast("string"))


def permutation_space(alphabets: DataFrame) -> DataFrame:
    """Every ordering of each distinct alphabet as ``(chars, text, missing)``.

    ``text`` is the first ``n-1`` symbols and ``missing`` the last. Each step picks
    one of the symbols not used yet; only the largest alphabet size reaches the
    driver, to fix the number of steps. Symbols of an alphabet are distinct.
    """
    shapes = (
        alphabets.select("chars").where(F.col("chars").isNotNull()).distinct()
        .withColumn("rest", code_points(F.col("chars")))
        .where(F.size("rest") > 0)
    )
    longest = shapes.agg(F.max(F.size("rest"))).first()[0] or 0
    start = shapes.withColumn("text", F.lit(""))
    grown = _expand(start, max(longest - 1, 0),
                    lambda step: F.when(F.size("rest") > 1, F.col("rest")).otherwise(_none()),
                    ["chars"])
    return grown.select("chars", "text", F.element_at("rest", 1).alias("missing"))


def digest_lookup(alphabets: DataFrame) -> DataFrame:
    """Permutation space with the digest of each hint text: ``(chars, text, missing, digest)``."""
    return permutation_space(alphabets).withColumn("digest", sha256_hex(F.col("text")))


def resolve_hints(units: DataFrame, lookup: DataFrame) -> DataFrame:
    """``(unit..., hint, text, missing)`` for every hint that matches an arrangement.

    Distinct hints are matched first, so a hint shared by many rows is looked up
    once; unmatched and null hints give no row.
    """
    hints = units.select("chars", F.explode(F.array_distinct("hint_list")).alias("hint")).distinct()
    matched = hints.join(
        lookup.select("chars", F.col("digest").alias("hint"), "text", "missing"),
        ["chars", "hint"],
    ).distinct()
    per_unit = units.select("*", F.explode(F.array_distinct("hint_list")).alias("hint"))
    return join_small(per_unit, matched, ["chars", "hint"])


def residual_alphabets(units: DataFrame, resolved: DataFrame) -> DataFrame:
    """Units with ``n_resolved`` and ``residual``, chars without resolved symbols, in order."""
    # Rows with the same alphabet and hints exclude the same symbols.
    keys = ["chars", "hint_list"]
    excluded = resolved.groupBy(*keys).agg(F.collect_set("missing").alias("excluded"))
    joined = units.join(excluded, keys, "left").withColumn(
        "excluded", F.coalesce("excluded", F.array().cast("array<string>")))
    left = F.filter(code_points(F.col("chars")), lambda s: ~F.array_contains(F.col("excluded"), s))
    return joined.select(
        *UNIT,
        F.size("excluded").alias("n_resolved"),
        F.array_join(left, "").alias("residual"),
        F.size(left).alias("residual_size"),
    )


def search_space(residual_size: Column, length: Column) -> Column:
    """``residual_size ** length`` as a long; null when it does not fit one."""
    # Two symbols or more exceed a long from length 63 on.
    power = F.aggregate(F.sequence(F.lit(1), F.least(length, F.lit(64))), F.lit(1).cast("long"),
                        lambda acc, _: F.try_multiply(acc, residual_size.cast("long")))
    return F.when(residual_size <= 1, residual_size.cast("long")).otherwise(power)


def _words_of(symbols: str, size: str, length: str) -> Column:
    """All words of ``length`` over ``symbols`` as one array, decoded from the numbers below ``size ** length``."""
    return F.expr(f"""transform(sequence(0L, cast(pow({size}, {length}) as long) - 1), n ->
        array_join(transform(sequence({length} - 1, 0), place -> {symbols}[cast(n div cast(pow({size}, place) as long) % {size} as int)]), ''))""")


def word_space(shapes: DataFrame) -> DataFrame:
    """Every word of each distinct ``(residual, length)`` as ``(residual, length, word)``.

    Symbols repeat; a residual of ``r`` symbols gives ``r**length`` words and an empty
    residual none. A word is a first part and as many blocks as its length asks for. Only the
    largest number of blocks reaches the driver, to fix the number of steps.

    Two kinds of spaces give no words, so that they can't keep other rows from being
    solved: those of more words than a long can count, and single words of more than
    100,000,000 symbols.
    """
    base = (
        shapes.select("residual", "length").distinct()
        .withColumn("symbols", code_points(F.col("residual")))
        .withColumn("r", F.size("symbols"))
        .where(((F.col("r") == 1) & (F.col("length") <= LONGEST_WORD))
               | ((F.col("r") > 1) & search_space(F.col("r"), F.col("length")).isNotNull()))
        .withColumn("size", F.when(F.col("r") > 1, F.greatest(F.lit(1), F.floor(F.log(F.lit(float(BLOCK_WORDS))) / F.log("r")))).cast("int"))
        .withColumn("blocks", F.when(F.col("r") > 1, F.expr("cast((length - 1) div size as int)")).otherwise(0))
        .withColumn("first_size", F.expr("cast(length - blocks * size as int)"))
    )
    most = base.agg(F.max("blocks")).first()[0] or 0
    spread = spread_partitions(shapes.sparkSession)
    parts = base.repartition(spread, "residual", "length").select(
        "residual", "length", "blocks", F.when(F.col("blocks") > 0, _words_of("symbols", "r", "size")).alias("block"),
        F.explode(F.when(F.col("r") == 1, F.array(F.expr("repeat(residual, cast(length as int))")))
                  .otherwise(_words_of("symbols", "r", "first_size"))).alias("text"))
    for step in range(most):
        parts = _after_choice(parts.select("*", F.explode(F.when(F.col("blocks") > step, F.col("block")).otherwise(_none())).alias("s")),
                              ["residual", "length", "blocks", "block"])
        if step == 0 and most > 1:
            parts = parts.repartition(spread, "residual", "length", "text")
    return parts.select("residual", "length", F.col("text").alias("word"))


def match_digests(units: DataFrame, words: DataFrame) -> DataFrame:
    """Units joined to the word whose SHA-256 hex equals their digest exactly."""
    hashed = words.withColumn("digest", sha256_hex(F.col("word")))
    targets = units.select("puzzle_id", "residual", "length", "digest")
    return join_small(hashed, targets, ["residual", "length", "digest"]).select(
        "puzzle_id", "residual", "length", "digest", F.col("word").alias("plaintext"))


def solve(raw: DataFrame, lookup: DataFrame | None = None) -> dict[str, DataFrame]:
    """The whole solver over raw puzzle rows; returns every intermediate table by name.

    ``units`` (with residuals), ``resolved`` hints, ``matches`` and ``solutions``
    (one row per puzzle id with a valid row; plaintext null when unsolved, else the
    smallest matching word by code point).
    """
    valid, quarantined = parse_puzzles(raw)
    units = materialize(solve_units(valid))
    if lookup is None:
        lookup = materialize(digest_lookup(units))
    resolved = resolve_hints(units, lookup)
    with_residual = materialize(residual_alphabets(units, resolved))
    words = word_space(with_residual)
    matches = match_digests(with_residual, words)
    found = matches.groupBy("puzzle_id").agg(F.min("plaintext").alias("plaintext"))
    solutions = units.select("puzzle_id").distinct().join(found, "puzzle_id", "left")
    return {
        "valid": valid,
        "quarantined": quarantined,
        "units": with_residual,
        "resolved": resolved,
        "words": words,
        "matches": matches,
        "solutions": solutions,
    }


def unresolved_puzzles(solutions: DataFrame) -> DataFrame:
    """Puzzle ids with a valid row that no candidate word solves."""
    return solutions.where(F.col("plaintext").isNull()).select("puzzle_id")


def explain_unsolved(solved: dict[str, DataFrame]) -> DataFrame:
    """Why puzzles stay unsolved: ``(puzzle_id, cause, plaintext, bad_hints)``, from the tables of :func:`solve`.

    Open puzzles are searched a second time, over all symbols of their alphabet. If a word
    fits now, a hint must have excluded one of its symbols: the cause is
    ``contradictory_hint``, with the smallest such word and the hints to blame. Otherwise it is
    ``malformed_digest`` where no row's digest is 64 lower-case hex digits, else ``no_word``.
    """
    still_open = unresolved_puzzles(solved["solutions"])
    units = materialize(solved["units"].join(still_open, "puzzle_id", "left_semi"))
    well_formed = F.col("digest").rlike("^[0-9a-f]{64}$")
    targets = units.where(well_formed).select("puzzle_id", F.col("chars").alias("residual"), "length", "digest").distinct()
    fits = match_digests(targets, word_space(targets)).withColumnRenamed("residual", "chars")
    smallest = Window.partitionBy("puzzle_id").orderBy("plaintext")
    fits = materialize(fits.withColumn("place", F.dense_rank().over(smallest)).where("place = 1").drop("place"))
    blamed = (solved["resolved"].join(fits, ["puzzle_id", "chars", "length", "digest"])
              .where(F.contains("plaintext", "missing")).groupBy("puzzle_id").agg(F.sort_array(F.collect_set("hint")).alias("bad_hints")))
    causes = units.groupBy("puzzle_id").agg(F.when(F.bool_or(well_formed), "no_word").otherwise("malformed_digest").alias("cause"))
    words = fits.select("puzzle_id", "plaintext").distinct()
    return causes.join(words, "puzzle_id", "left").join(blamed, "puzzle_id", "left").select(
        "puzzle_id", F.when(F.col("plaintext").isNotNull(), "contradictory_hint").otherwise(F.col("cause")).alias("cause"),
        "plaintext", F.coalesce("bad_hints", F.array().cast("array<string>")).alias("bad_hints"))


def solve_summary(raw: DataFrame, valid: DataFrame, solutions: DataFrame,
                  by: str = "batch_file") -> DataFrame:
    """Per ``by`` value: rows read, and distinct puzzles with a valid row solved or open."""
    rows = raw.groupBy(by).agg(F.count("*").alias("rows"))
    status = (
        valid.select(by, "puzzle_id").distinct()
        .join(solutions, "puzzle_id")
        .groupBy(by)
        .agg(F.count_if(F.col("plaintext").isNotNull()).alias("solved"),
             F.count_if(F.col("plaintext").isNull()).alias("open"))
    )
    return rows.join(status, by, "left").select(
        by, "rows",
        F.coalesce("solved", F.lit(0)).cast("long").alias("solved"),
        F.coalesce("open", F.lit(0)).cast("long").alias("open"),
    )


def hint_coverage(units: DataFrame) -> DataFrame:
    """Per unit: hints given, symbols resolved, residual size and words left to try."""
    return units.select(
        "puzzle_id",
        F.size("hint_list").alias("n_hints"),
        F.col("n_resolved").cast("int"),
        F.col("residual_size").cast("int"),
        search_space(F.col("residual_size"), F.col("length")).alias("space"),
    )
