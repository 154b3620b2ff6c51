"""Choosing documents so that sources reach target shares of the training tokens.

Shares are set on a tree of domains, languages and sources. A source that cannot
fill its share, even when it is repeated, passes the rest to its siblings, and only what a
whole branch cannot take goes to the branches beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sievekit.session import materialize, read_table

LEVELS = ("domain", "lang", "source")
# Parts of a source's shuffled order that are summed before single documents are ranked.
_SLICES = 4096


def count_tokens(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(nodes: DataFrame, parent: list[str], budget: str) -> DataFrame:
    """Split each parent's ``budget`` over its children by ``weight``, none above its ``most``.

    Children are filled in order of ``most / weight``: once a child is not full at the rate of
    the budget left per weight left, all later ones get that rate too. Adds ``given``.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("most") / F.col("weight"), *nodes.columns[:len(parent) + 1])
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    rate = ((F.col(budget) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
            / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    full = F.col("most") <= F.col("weight") * F.col("_rate")
    # The rate falls after the first child that is not full, so that child has the highest.
    level = F.max(F.when(~full, F.col("_rate"))).over(Window.partitionBy(*parent))
    return (nodes.withColumn("_rate", rate).withColumn("_level", level)
            .withColumn("given", F.when(full, F.col("most")).otherwise(F.col("weight") * F.col("_level")))
            .drop("_rate", "_level"))


def leaf_budgets(leaves: DataFrame, tokens: float, max_epochs: float) -> DataFrame:
    """Add each leaf's token budget, ``given``; ``leaves`` has LEVELS, ``weight`` and ``n_tokens``.

    The weight of a branch is the sum of its leaves' weights.
    """
    leaves = leaves.withColumn("most", F.col("n_tokens") * F.lit(float(max_epochs)))
    budgets = None
    for depth in range(1, len(LEVELS) + 1):
        names, parent = list(LEVELS[:depth]), list(LEVELS[:depth - 1])
        nodes = leaves.groupBy(*names).agg(F.sum("weight").alias("weight"), F.sum("most").alias("most"))
        if budgets is None:
            nodes = nodes.withColumn("budget", F.lit(float(tokens)))
        else:
            nodes = nodes.join(budgets, parent)
        budgets = share_out(nodes, parent, "budget").select(*names, F.col("given").alias("budget"))
    return leaves.drop("most").join(budgets.withColumnRenamed("budget", "given"), list(LEVELS))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, share: float = 0.5, max_epochs: float = 4,
                seed: int = 0) -> DataFrame:
    """Choose documents so that the leaves of the source tree reach their weights.

    ``docs`` has ``doc_id``, ``text`` and LEVELS; a null level is a branch of its own (``""``).
    ``weights`` has LEVELS and ``weight``; a leaf it lacks, or all without it, weighs 1. The
    budget is ``share`` of all tokens. Every epoch puts a leaf's documents into a new order
    drawn from ``seed``; the leaf's budget takes whole epochs, then the first documents of
    the next, and the document on the border if at least half of it fits. Returns the
    chosen rows with ``n_tokens`` and ``epochs``, how often each is used; columns already named
    so are replaced. Rows that repeat an id and text get the same epochs. Texts without words
    are never chosen.
    """
    docs = docs.drop("n_tokens", "epochs")
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in LEVELS]
    # A document is known by its id and text, so repeated rows share one fate.
    key = [F.xxhash64("doc_id", "text").alias("key"), F.xxhash64(F.lit(1), "text", "doc_id").alias("key2")]
    sizes = materialize(docs.select(*key, *named, count_tokens(F.col("text")).alias("n_tokens")).where("n_tokens > 0"))
    leaves = sizes.groupBy(*LEVELS).agg(F.sum("n_tokens").cast("double").alias("n_tokens"))
    if weights is None:
        leaves = leaves.withColumn("weight", F.lit(1.0))
    else:
        chosen = weights.select(*named, F.col("weight").cast("double")).dropDuplicates(list(LEVELS))
        leaves = leaves.join(chosen, list(LEVELS), "left").fillna(1.0, ["weight"]).where("weight > 0")
    total = sizes.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    # Written once, as every step below asks for them: one row per source, not per document.
    budgets = materialize(leaf_budgets(materialize(leaves), share * total, max_epochs).select(
        *LEVELS, F.floor(F.col("given") / F.col("n_tokens") + 1e-9).alias("whole"),
        (F.col("given") - F.floor(F.col("given") / F.col("n_tokens") + 1e-9) * F.col("n_tokens")).alias("rest")))
    # The order within the last, partial epoch, in slices: a large source is never sorted
    # as a whole, only the one slice in which its budget ends.
    place = F.xxhash64(F.lit(seed), "whole", "key")
    placed = sizes.join(budgets, list(LEVELS)).withColumn("place", place).withColumn(
        "slice", F.shiftrightunsigned("place", 64 - _SLICES.bit_length() + 1))
    by_slice = Window.partitionBy(*LEVELS).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = materialize(placed.groupBy(*LEVELS, "slice").agg(F.sum("n_tokens").alias("size"))
                         .withColumn("before", F.coalesce(F.sum("size").over(by_slice), F.lit(0))))
    placed = placed.join(slices, [*LEVELS, "slice"])
    inside = F.col("before") + F.col("size") <= F.col("rest")
    within = Window.partitionBy(*LEVELS, "slice").orderBy("place", "key2").rowsBetween(Window.unboundedPreceding, -1)
    border = (placed.where(~inside & (F.col("before") < F.col("rest")))
              .withColumn("start", F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
              .withColumn("more", (F.col("start") + F.col("n_tokens") / 2 <= F.col("rest")).cast("int")))
    columns = ["key", "key2", "n_tokens", "whole", "more"]
    picked = (placed.where(inside).withColumn("more", F.lit(1)).select(columns)
              .union(border.select(columns))
              .union(placed.where(~inside & (F.col("before") >= F.col("rest"))).withColumn("more", F.lit(0)).select(columns))
              .select("key", "key2", "n_tokens", (F.col("whole") + F.col("more")).cast("int").alias("epochs"))
              .where("epochs > 0").groupBy("key", "key2", "n_tokens").agg(F.max("epochs").alias("epochs")))
    # The row travels as one value, so that no column of it can clash with the names used here.
    return docs.select(F.struct("*").alias("row"), *key).join(picked, ["key", "key2"]).select("row.*", "n_tokens", "epochs")


# How much a source of each domain weighs in the mix: edited text more than loose talk.
DOMAIN_WEIGHTS = {"web": 1.0, "books": 3.0, "news": 2.0, "forums": 0.5}


def source_weights(docs: DataFrame) -> DataFrame:
    """Target weights of all sources in ``docs``, by their domain: LEVELS and ``weight``."""
    weights = F.create_map(*(F.lit(x) for pair in DOMAIN_WEIGHTS.items() for x in pair))
    return docs.select(*LEVELS).distinct().withColumn("weight", weights[F.col("domain")])


def with_domain(docs: DataFrame) -> DataFrame:
    """Name the domain of each document: the family that its source's number belongs to."""
    number = F.coalesce(F.regexp_extract("source", r"(\d+)$", 1).try_cast("int"), F.lit(0))
    return docs.withColumn("domain", F.element_at(F.array(*map(F.lit, ("web", "books", "news", "forums"))), number % 4 + 1))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half of all tokens, spread over the sources of every domain and language by their weights."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    docs = with_domain(docs)
    return mix_sources(docs, source_weights(docs)).select("doc_id", *LEVELS, "n_tokens", "epochs")
