"""Unary inclusion dependency (IND) discovery as a single-pass DataFrame plan.

``A < B`` holds when A and B are different attributes, A has at least one value,
and every distinct non-null value of A is also a value of B. Values compare as
exact text. The plan follows the single-pass algorithm of Kruse, Papenbrock and
Naumann ("Scaling Out the Discovery of Inclusion Dependencies", BTW 2015):

1. melt every table into ``(attr, value)`` cells;
2. group cells by value into the sorted set of attributes holding it;
3. keep only the distinct attribute sets, with how many values share each;
4. for each attribute ``a``, intersect the sets that contain it.

Step 4 is done by counting instead of by collecting lists: ``b`` is in every set
containing ``a`` exactly when the number of distinct sets holding both equals the
number of distinct sets holding ``a``. The pair counts are generated from the
distinct sets only, whose number is tiny next to the number of values, and they
are aggregated map-side before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import bits as B

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
# Column types that take part in discovery by default: integers and text.
MELTED_TYPES = _INTEGRAL + (T.StringType,)


def melt_cells(df: DataFrame, table: str | None = None, columns: list[str] | None = None,
               qualify: bool = False, per_column: bool = False) -> DataFrame:
    """One ``(attr, value)`` row per non-null cell of the integer and string columns.

    Integers become their plain decimal text. Other types are left out unless
    named in ``columns``. ``attr`` is ``table.column`` when ``qualify`` is set.

    With ``per_column`` the cells are a union of one single-column projection per
    column. Over a columnar scan (parquet) each projection reads only its column, so
    the total read is the same as one scan, while every column gets tasks of its
    own and no row is widened into an array of all its cells.
    """
    prefix = f"{table}." if qualify and table else ""
    # Columns go by position: names may hold dots, or differ only in case.
    melted = [(prefix + f.name, f"c{i}") for i, f in enumerate(df.schema.fields)
              if (f.name in columns if columns is not None else isinstance(f.dataType, MELTED_TYPES))]
    if not melted:
        return df.sparkSession.createDataFrame([], "attr string, value string")
    df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    if per_column:
        return union_cells([
            df.select(F.lit(attr).alias("attr"), F.col(c).cast("string").alias("value"))
            .where(F.col(c).isNotNull())
            for attr, c in melted
        ])
    stacked = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(attr).alias("attr"), F.col(c).cast("string").alias("value"))
            for attr, c in melted
        ])).alias("cell")
    )
    return stacked.select("cell.attr", "cell.value").where(F.col("value").isNotNull())


def union_cells(cells: list[DataFrame]) -> DataFrame:
    """Bag union of several cell tables."""
    return reduce(lambda a, b: a.unionByName(b), cells)


def attribute_names(cells: DataFrame) -> list[str]:
    """The distinct attribute names of a cell table, sorted by code point."""
    return sorted(r.attr for r in cells.select("attr").distinct().collect())


def _mask_columns(n_attrs: int) -> list[str]:
    return [f"_m{w}" for w in range((n_attrs + 63) // 64)]


def attribute_masks(cells: DataFrame, attributes: list[str]) -> DataFrame:
    """For each distinct value, the attributes holding it as 64-bit mask words.

    Attribute ``i`` of the sorted ``attributes`` is bit ``i mod 64`` of word
    ``i div 64``. OR-ing masks is a plain hash aggregate with code generation and
    map-side combining, so no per-value collection is built; only the attribute
    list, which is schema metadata, is known to the driver.
    """
    if not attributes:
        return cells.where(F.lit(False)).select("value").distinct()
    index = F.create_map(*[x for i, a in enumerate(attributes) for x in (F.lit(a), F.lit(i))])
    with_idx = cells.where(F.col("value").isNotNull()).select(
        "value", F.try_element_at(index, F.col("attr")).alias("_i"))
    words = [
        F.bit_or(F.when(F.shiftright(F.col("_i"), 6) == w, B.single_bit(F.col("_i").bitwiseAND(63)))
                 .otherwise(B.lit_long(0))).alias(c)
        for w, c in enumerate(_mask_columns(len(attributes)))
    ]
    return with_idx.groupBy("value").agg(*words)


def masks_to_attrs(attributes: list[str]) -> Column:
    """The sorted attribute names a row's mask words hold."""
    cols = _mask_columns(len(attributes))
    if not cols:
        return F.array().cast("array<string>")
    names = F.array(*[F.lit(a) for a in attributes])
    masks = F.array(*[F.col(c) for c in cols])
    picked = F.transform(
        F.sequence(F.lit(0), F.lit(len(attributes) - 1)),
        lambda i: F.when(
            B.has_bit(F.element_at(masks, F.shiftright(i, 6) + 1), i.bitwiseAND(63)),
            F.element_at(names, i + 1)),
    )
    return F.filter(picked, lambda a: a.isNotNull())


def attribute_sets(cells: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """For each distinct value, the sorted set of attributes holding it."""
    attributes = attributes if attributes is not None else attribute_names(cells)
    return attribute_masks(cells, attributes).select(
        "value", masks_to_attrs(attributes).alias("attrs"))


def attribute_set_counts(cells: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """The distinct attribute sets of a cell table with ``n_values`` each.

    Values are grouped by their mask words, then the (few) distinct masks are
    grouped again and only then turned into name arrays.
    """
    attributes = attributes if attributes is not None else attribute_names(cells)
    if not attributes:
        return cells.sparkSession.createDataFrame([], "attrs array<string>, n_values long")
    cols = _mask_columns(len(attributes))
    counts = attribute_masks(cells, attributes).groupBy(*cols).agg(F.count("*").alias("n_values"))
    return counts.select(masks_to_attrs(attributes).alias("attrs"), "n_values")


def distinct_attribute_sets(sets: DataFrame) -> DataFrame:
    """The distinct attribute sets with ``n_values``, the values sharing each."""
    return sets.groupBy("attrs").agg(F.count("*").alias("n_values"))


def inclusion_lists(set_counts: DataFrame) -> DataFrame:
    """For each distinct set and each member, the other members (possibly none)."""
    return (
        set_counts.select(F.explode("attrs").alias("dependent"), "attrs")
        .select("dependent", F.array_remove("attrs", F.col("dependent")).alias("candidates"))
        .distinct()
    )


def pair_counts(set_counts: DataFrame) -> DataFrame:
    """``(dependent, referenced, n_sets, n_own)`` for attributes sharing a set.

    ``n_sets`` counts the distinct sets holding both; ``n_own`` the distinct sets
    holding ``dependent``. The referenced side includes ``dependent`` itself.
    """
    pairs = (
        set_counts.select(F.explode("attrs").alias("dependent"), "attrs")
        .select("dependent", F.explode("attrs").alias("referenced"))
        .groupBy("dependent", "referenced")
        .agg(F.count("*").alias("n_sets"))
    )
    own = Window.partitionBy("dependent")
    return pairs.withColumn("n_own", F.max("n_sets").over(own))


def ind_pairs(set_counts: DataFrame) -> DataFrame:
    """Flat INDs: one ``(dependent, referenced)`` row per holding pair."""
    return (
        pair_counts(set_counts)
        .where((F.col("n_sets") == F.col("n_own")) & (F.col("dependent") != F.col("referenced")))
        .select("dependent", "referenced")
    )


def intersect_lists(set_counts: DataFrame) -> DataFrame:
    """For every attribute with a value, the sorted attributes that include it (maybe none)."""
    holds = (F.col("n_sets") == F.col("n_own")) & (F.col("dependent") != F.col("referenced"))
    return (
        pair_counts(set_counts)
        .groupBy("dependent")
        .agg(F.array_sort(F.collect_list(F.when(holds, F.col("referenced")))).alias("referenced"))
    )


def format_inds(pairs: DataFrame) -> DataFrame:
    """Report lines ``A < B, C`` per dependent, the right side sorted by code point."""
    return (
        pairs.groupBy("dependent")
        .agg(F.array_sort(F.collect_list("referenced")).alias("refs"))
        .select("dependent",
                F.concat(F.col("dependent"), F.lit(" < "), F.array_join("refs", ", ")).alias("line"))
    )


def attribute_value_counts(set_counts: DataFrame) -> DataFrame:
    """Distinct non-null value count per attribute, from the distinct sets."""
    return (
        set_counts.select(F.explode("attrs").alias("attr"), "n_values")
        .groupBy("attr")
        .agg(F.sum("n_values").cast("long").alias("n_distinct"))
    )


def ind_support_stats(set_counts: DataFrame) -> DataFrame:
    """Each IND with the distinct value counts of its two sides."""
    counts = attribute_value_counts(set_counts)
    dep = counts.select(F.col("attr").alias("dependent"), F.col("n_distinct").alias("dependent_values"))
    ref = counts.select(F.col("attr").alias("referenced"), F.col("n_distinct").alias("referenced_values"))
    return ind_pairs(set_counts).join(dep, "dependent").join(ref, "referenced").select(
        "dependent", "referenced", "dependent_values", "referenced_values")


def equal_value_columns(set_counts: DataFrame) -> DataFrame:
    """Attribute pairs that include each other, i.e. hold the same distinct values."""
    pairs = ind_pairs(set_counts)
    back = pairs.select(F.col("dependent").alias("referenced"), F.col("referenced").alias("dependent"))
    return (
        pairs.join(back, ["dependent", "referenced"], "left_semi")
        .where(F.col("dependent") < F.col("referenced"))
        .select(F.col("dependent").alias("attr_a"), F.col("referenced").alias("attr_b"))
    )


def discover_inds(cells: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """All unary INDs of a cell table as ``(dependent, referenced)`` pairs.

    Same-table pairs, both directions of equal columns and transitive pairs are all
    reported; there is no minimisation. An attribute with no value takes part in none.
    """
    return ind_pairs(attribute_set_counts(cells, attributes))
