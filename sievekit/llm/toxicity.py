"""Toxicity scores for text whose insults may be disguised.

A noisy channel undoes the disguise: every token that looks tampered with (leetspeak,
letters set apart, drawn-out letters) becomes a lattice of letters it may stand for, and a
Viterbi search picks the likeliest reading under a character language model. The words
of the restored text are then scored.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sievekit.llm.words import _mixed, as_long, blocks, window_hashes
from sievekit.operators.bloom import build_bloom, might_contain
from sievekit.session import materialize, read_table

# Letters that a symbol is commonly written for.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou", "#": "h",
}
WORD = re.compile(r"[^\W\d_]+")
DRAWN_OUT = re.compile(r"([^\W\d_])\1\1")
SET_APART = re.compile(r"(?<!\S)[^\W_](?: [^\W_]){2,}(?!\S)")
# Four and more equal signs say no more than three do.
LONG_REPEAT = re.compile(r"(.)\1{3,}")
_MARKS = str.maketrans("", "", " .-_~'")
_EDGES = ".,;:?%&#()[]{}\"'`<>/\\~-_=*"

# log10 costs of the channel: a letter written as a look-alike, and one more repeat.
_SWAP, _REPEAT = -0.5, -0.3

# 64-bit words in the sketch of a text's words.
SKETCH_WORDS = 8
FILTER_BITS = 1 << 24


class ToxicityModel(NamedTuple):
    """What scoring needs: word evidence, the rate of label 1 without any, letter statistics."""

    weights: dict[str, float]
    base_rate: float
    letters: dict[str, float]


def count_runs(words: Iterable[tuple[str, int]], order: int = 5) -> tuple[Counter, Counter]:
    """How often each run of up to ``order`` letters occurs, and each run that a letter follows.

    ``^`` and ``$`` bound a word.
    """
    runs, before = Counter(), Counter()
    for word, n in words:
        padded = f"^{word}$"
        for k in range(1, len(padded)):
            for size in range(min(order - 1, k) + 1):
                runs[padded[k - size:k + 1]] += n
                before[padded[k - size:k]] += n
    return runs, before


def run_chances(counts: Iterable[tuple[str, int, int]]) -> dict[str, float]:
    """log10 P(last letter | letters before it) for each run, from the two counts of :func:`count_runs`.

    Longer runs are looked up first when decoding.
    """
    counts = list(counts)
    before = {run: starts for run, _, starts in counts if starts}
    return {run: math.log10(n / (before[run[:-1]] + 1)) for run, n, _ in counts if n}


def letter_model(words: dict[str, int]) -> dict[str, float]:
    """Letter statistics of words and how often each occurs."""
    runs, before = count_runs(words.items())
    return run_chances((run, runs[run], before[run]) for run in runs.keys() | before.keys())


def _next_letter(letters: dict[str, float], text: str, letter: str) -> float:
    """log10 P(letter | text), backing off to shorter contexts at a price."""
    for size in range(4, -1, -1):
        if size <= len(text):
            found = letters.get((text[-size:] if size else "") + letter)
            if found is not None:
                return found - 0.7 * (min(4, len(text)) - size)
    return -8.0


def restore(token: str, letters: dict[str, float]) -> str:
    """Likeliest word behind a disguised token: a Viterbi search over its letter lattice.

    The state is the last four letters written. At each sign the search may write any
    letter the sign can stand for, or nothing when the sign repeats the letter before it.
    A token with a sign that stands for no letter is returned as it is.
    """
    signs = LONG_REPEAT.sub(r"\1\1\1", token.lower().translate(_MARKS))
    # Per state its score, its last letters, and the letters written so far as a chain.
    best = {"^": (0.0, "^", ())}
    for sign in signs:
        options = [(sign, 0.0)] if sign.isalpha() else [(c, _SWAP) for c in LEET.get(sign, "")]
        then: dict[str, tuple[float, str, tuple]] = {}
        for score, last, chain in best.values():
            for letter, cost in options:
                steps = [(score + cost + _next_letter(letters, last, letter), (last + letter)[-4:], (letter, chain))]
                if last[-1] == letter:
                    steps.append((score + cost + _REPEAT, last, chain))
                for step in steps:
                    state = step[1]
                    if state not in then or step[0] > then[state][0]:
                        then[state] = step
        if not then:
            return token
        best = then
    chain = max((score + _next_letter(letters, last, "$"), last, chain) for score, last, chain in best.values())[2]
    written = []
    while chain:
        letter, chain = chain
        written.append(letter)
    return "".join(reversed(written))


def word_features(word: str) -> list[str]:
    """The word and its beginnings of 3 to 6 letters, written ``begi*``: insults are inflected."""
    return [word, *(word[:k] + "*" for k in range(3, min(7, len(word))))]


class TokenReadings(dict):
    """The strongest evidence in each token of lower-case text, worked out once per token."""

    def __init__(self, model: ToxicityModel, size: int = 300_000):
        self.model, self.size = model, size

    def __missing__(self, token: str) -> tuple[str, ...]:
        weights = self.model.weights
        core = token.strip(_EDGES)
        words = [core] if core.isalpha() else WORD.findall(token)
        disguised = not core.isalpha() or DRAWN_OUT.search(core)
        if disguised and len(core) >= 3 and any(c.isalpha() for c in core):
            words.append(restore(core, self.model.letters))
            words.append(restore(core.rstrip("!$+|"), self.model.letters))
        if len(self) >= self.size:
            self.clear()
        known = [f for w in words for f in word_features(w) if f in weights]
        found = (max(known, key=weights.get),) if known else ()
        if len(token) <= 100:
            self[token] = found
        return found


def score_text(text: str, readings: TokenReadings) -> float:
    """Chance that a text carries label 1: its words are independent pieces of evidence."""
    text, model = text.lower(), readings.model
    found = {word for token in set(text.split()) for word in readings[token]}
    found.update(word for match in SET_APART.finditer(text) for word in readings[match[0]])
    clean = 1 - model.base_rate
    for word in found:
        clean *= 1 - model.weights[word]
    return 1 - clean


def is_evidence(features: int, base: float) -> Column:
    """Whether documents with a feature carry label 1 far more often than chance allows.

    The rows hold ``bad``, documents with label 1, and ``n``, all documents with the feature.
    It counts as evidence when its likelihood gain over the base rate beats what the luckiest
    of all ``features`` would reach, and at least 70% of its documents carry the label.
    """
    base = min(max(base, 1e-3), 0.999)
    rate = (F.col("bad") + 0.5) / (F.col("n") + 1)
    gain = F.col("bad") * F.log(rate / base) + (F.col("n") - F.col("bad")) * F.log((1 - rate) / (1 - base))
    return (rate >= 0.7) & (rate > base) & (gain >= math.log(max(features, 1)) + 3)


def weigh_features(evidence: list[tuple[str, int, int]]) -> dict[str, float]:
    """The rate of label 1 for each feature, from its documents with label 1 and all its documents.

    A beginning is left out when one longer feature accounts for nearly all of it, as
    ``worthless`` does for ``wor*``: the beginning would add only other words.
    """
    marked = {feature: bad for feature, bad, _ in evidence}
    explained = {longer.rstrip("*")[:k] + "*" for longer, bad in marked.items() for k in range(3, 7)
                 if longer != longer.rstrip("*")[:k] + "*" and bad >= 0.9 * marked.get(longer[:k] + "*", math.inf)}
    return {feature: (bad + 0.5) / (n + 1) for feature, bad, n in evidence if feature not in explained}


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column) -> ToxicityModel:
    """Learn from every document with a usable label.

    ``learn`` says which rows of ``labels`` (``doc_id``, ``toxic``) may be used. All words and
    word beginnings found in two documents or more are weighed. Only those that count as
    evidence and the letter statistics leave the executors. Near copies with the same label
    count once, see :func:`drop_near_copies`. Without usable labels every text scores 0.5.
    """
    usable = (labels.where(learn & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    rows = (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .join(usable, "doc_id")
            .select(F.monotonically_increasing_id().alias("row"), "toxic", "text"))
    texts = materialize(drop_near_copies(materialize(
        rows.mapInArrow(_word_lists, "row long, toxic int, words array<string>, prints array<int>, bands array<long>"))))
    n, bad = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n:
        return ToxicityModel({}, 0.5, {})
    common = materialize(texts.mapInArrow(_feature_counts, "feature string, bad long, n long").groupBy("feature")
                         .agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).where("n > 1"))
    weights = weigh_features([tuple(r) for r in common.where(is_evidence(common.count(), bad / n))
                              .select("feature", "bad", "n").collect()])

    def unexplained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = [toxic for toxic, words in zip(batch["toxic"].to_pylist(), batch["words"].to_pylist())
                    if not any(f in weights for w in words for f in word_features(w))]
            yield pa.RecordBatch.from_pydict({"n": pa.array([len(left)], pa.int64()),
                                              "bad": pa.array([sum(left)], pa.int64())})

    n, bad = (texts.mapInArrow(unexplained, "n long, bad long")
              .agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first())
    runs = (common.where("feature not like '%*'").select("feature", "n").mapInArrow(_run_counts, "run string, n long, starts long")
            .groupBy("run").agg(F.sum("n").alias("n"), F.sum("starts").alias("starts")).toArrow())
    counts = zip(*(runs[c].to_pylist() for c in ("run", "n", "starts")))
    return ToxicityModel(weights, (bad + 0.5) / (n + 1), run_chances(counts))


def drop_near_copies(texts: DataFrame) -> DataFrame:
    """Drop texts that share at least 80% of their words with a kept text of the same label.

    ``texts`` has ``row``, ``toxic``, ``words``, their 32-bit ``prints`` and ``bands``. Texts with an
    equal band are only candidates: each is compared with the first text of its band. Short sketches
    settle most pairs, see :func:`_print_sketches`; only texts of the others send all their prints.
    """
    banded = texts.select("row", "toxic", F.explode("bands").alias("band"))
    first = banded.groupBy("toxic", "band").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = banded.join(first, ["toxic", "band"]).where("first < row").select("row", "first").distinct()
    sketches = materialize(texts.select("row", "prints").mapInArrow(_print_sketches, "row long, n int, digest long, bits array<long>"))
    apart = sum((F.bit_count(F.col("bits")[k].bitwiseXOR(F.col("other_bits")[k])) for k in range(SKETCH_WORDS)), F.lit(0))
    # Two sets share 80% of their prints if they differ in at most a ninth of their added sizes.
    likely = materialize(pairs.join(sketches, "row").join(sketches.toDF("first", "other_n", "other_digest", "other_bits"), "first")
                         .where(apart * 9 <= F.col("n") + F.col("other_n"))
                         .select("row", "first", F.expr("n = other_n and digest = other_digest").alias("same")))
    unsure = likely.where("not same").select("row", "first")
    node = F.col("row").cast("string")
    prints = might_contain(texts.select("row", "prints"), build_bloom(unsure.select("row").union(unsure.select("first")), node, FILTER_BITS), node)
    near = (unsure.join(prints, "row").join(prints.toDF("first", "others"), "first")
            .where(F.size(F.array_intersect("prints", "others")) * 5 >= F.size(F.array_union("prints", "others")) * 4))
    copies = materialize(likely.where("same").select("row", "first").union(near.select("row", "first")))
    # A text goes only if the one it copies stays.
    gone = copies.join(copies.select(F.col("row").alias("first")).distinct(), "first", "left_anti").select("row").distinct()
    return texts.join(gone, "row", "left_anti").select("toxic", "words")


def _print_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of distinct prints of each text, a digest of them, and a sketch in which each flips one bit.

    Two sketches never differ in more bits than the sets differ in prints.
    """
    for batch in batches:
        sizes, digests, bits = [], [], np.zeros((len(batch), SKETCH_WORDS), np.uint64)
        for k, prints in enumerate(batch["prints"]):
            hashes = _mixed(np.unique(prints.values.to_numpy()).view(np.uint32).astype(np.uint64))
            sizes.append(len(hashes))
            digests.append(hashes.sum(dtype=np.uint64))
            np.bitwise_xor.at(bits[k], (hashes >> np.uint64(6)).astype(np.int64) % SKETCH_WORDS, np.uint64(1) << (hashes & np.uint64(63)))
        yield pa.RecordBatch.from_pydict({
            "row": batch["row"], "n": pa.array(sizes, pa.int32()), "digest": as_long(np.array(digests, np.uint64)),
            "bits": pa.array(list(bits.view(np.int64)), pa.list_(pa.int64()))})


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each text, a 32-bit print of each word, and eight bands of four min-hashes each.

    Texts that share 80% of their words have an equal band in 98 of 100 cases.
    """
    seeds = _mixed(np.arange(1, 33, dtype=np.uint64))
    for batch in batches:
        words = [sorted(set(WORD.findall(text.lower()))) for text in batch["text"].to_pylist()]
        bands = np.zeros((len(words), 8), np.uint64)
        prints = [np.array([zlib.crc32(w.encode()) for w in ws], np.uint32).view(np.int32) for ws in words]
        for k, ws in enumerate(words):
            if ws:
                hashes = np.array([zlib.crc32(w.encode()) << 16 ^ zlib.adler32(w.encode()) for w in ws], np.uint64)
                least = np.array([_mixed(hashes ^ seed).min() for seed in seeds])
                bands[k] = window_hashes(least, 4)[::4]
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["toxic"], pa.array(words, pa.list_(pa.string())),
             pa.array(prints, pa.list_(pa.int32())), pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))],
            ["row", "toxic", "words", "prints", "bands"])


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(), Counter()
        for toxic, words in zip(batch["toxic"].to_pylist(), batch["words"].to_pylist()):
            counts[toxic].update({f for word in words for f in word_features(word)})
        names = list(counts[0].keys() | counts[1].keys())
        bad, clean = ([c[f] for f in names] for c in (counts[1], counts[0]))
        yield pa.RecordBatch.from_pydict({
            "feature": pa.array(names, pa.string()), "bad": pa.array(bad, pa.int64()),
            "n": pa.array([x + y for x, y in zip(bad, clean)], pa.int64())})


def _run_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, before = count_runs(zip(batch["feature"].to_pylist(), batch["n"].to_pylist()))
        names = list(runs.keys() | before.keys())
        yield pa.RecordBatch.from_pydict({"run": pa.array(names, pa.string()), "n": pa.array([runs[r] for r in names], pa.int64()),
                                          "starts": pa.array([before[r] for r in names], pa.int64())})


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """Add a column with each text's score from 0 to 1; null and empty texts get the base rate."""
    if name in docs.columns:
        docs = docs.drop(name)
    schema = StructType([*docs.schema.fields, StructField(name, DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readings = TokenReadings(model)
        for batch in blocks(batches):
            scores = [score_text(text or "", readings) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, name])

    return docs.mapInArrow(score, schema)


def label_fold() -> Column:
    """Fold 0, 1 or 2 of a document by its ``doc_id``; fold 1 is held out of training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; labels of the held-out fold are not used."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"), label_fold() != 1)
    scored = score_toxicity(docs, model, "score")
    return scored.select("doc_id", (label_fold() == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
