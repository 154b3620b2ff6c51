"""Finding benchmark passages in training text by greedy string tiling.

A passage counts as leaked when non-overlapping common word runs cover most of it, in any
order, so a passage whose sentences were rearranged is still found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.llm.words import SYMBOL_BREAKS, blocks, cut_words, grams
from sievekit.session import read_table

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
BLOCK_ITEMS_BYTES = 8 << 20


class _Runs:
    """Karp-Rabin hashes of all runs of one word sequence, and the words already marked."""

    def __init__(self, words: np.ndarray, marked: np.ndarray):
        self.words, self.marked = words, marked
        self.powers = np.cumprod(np.full(len(words), _BASE, np.uint64))
        falling = np.cumprod(np.full(len(words), _INVERSE, np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * falling, dtype=np.uint64)])

    def hashes(self, size: int) -> np.ndarray:
        """Hash of the run of ``size`` words at each place; 0 where a word of it is marked."""
        before = np.concatenate([[0], np.cumsum(self.marked)])
        free = before[size:] == before[:-size]
        return np.where(free, (self.sums[size:] - self.sums[:-size]) * self.powers[:len(free)], np.uint64(0))


def covered_words(item: np.ndarray, text: np.ndarray, min_run: int = 3) -> int:
    """Words of ``item`` covered by greedy string tiling against ``text`` (arrays of word hashes).

    The longest common run of unmarked words is marked on both sides first, then the next
    longest, down to ``min_run`` words.
    """
    # Words that the item lacks can't match; one of them is kept to part its neighbours.
    common = np.isin(text, item)
    kept = common | np.concatenate([[True], common[:-1]])[:len(text)]
    a, b = _Runs(item, np.zeros(len(item), bool)), _Runs(text[kept], ~common[kept])
    for size in range(min(len(a.words), len(b.words)), min_run - 1, -1):
        left, right = a.hashes(size), b.hashes(size)
        for i in np.flatnonzero(np.isin(left, right) & (left != 0)):
            for j in np.flatnonzero(right == left[i]):
                if a.marked[i:i + size].any():
                    break
                if not b.marked[j:j + size].any() and np.array_equal(a.words[i:i + size], b.words[j:j + size]):
                    a.marked[i:i + size] = b.marked[j:j + size] = True
    return int(a.marked.sum())


def _leaks(ids: list[int], texts: pa.Array, min_run: int, percent: int):
    """Task function that compares documents with one bounded block of benchmark items."""
    words = cut_words(texts, lower=True, breaks=SYMBOL_BREAKS)
    items = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    seeds, owners = grams(words, min_run)
    # An item shorter than a seed is looked up by its first word.
    for k, item in enumerate(items):
        if 0 < len(item) < min_run:
            seeds, owners = np.append(seeds, item[0]), np.append(owners, k)
    order = np.argsort(seeds)
    seeds, owners = seeds[order], owners[order]
    screen = np.zeros(1 << 20, bool)
    screen[seeds & np.uint64((1 << 20) - 1)] = True
    # A tile of k words holds at least k / min_run seeds, so a covered item has this many in the document.
    needed = np.array([percent * len(item) / 100 / min_run for item in items])
    short = any(0 < len(item) < min_run for item in items)

    def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = cut_words(batch["text"], lower=True, breaks=SYMBOL_BREAKS)
            found, doc = grams(words, min_run)
            if short:
                found = np.append(found, words.hashes)
                doc = np.append(doc, np.repeat(np.arange(len(batch)), np.diff(words.first)))
            near = screen[found & np.uint64((1 << 20) - 1)]
            found, doc = found[near], doc[near]
            low, high = np.searchsorted(seeds, found), np.searchsorted(seeds, found, "right")
            hit = high > low
            low, high, doc = low[hit], high[hit], doc[hit]
            order = np.argsort(doc, kind="stable")
            pairs = []
            for at in np.split(order, np.flatnonzero(np.diff(doc[order])) + 1) if len(order) else []:
                # Every place of an item counts once, however often the document repeats its words.
                starts, first = np.unique(low[at], return_index=True)
                sizes = high[at][first] - starts
                places = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
                near_items, n = np.unique(owners[places], return_counts=True)
                pairs += [(int(doc[at[0]]), int(k)) for k in near_items[n >= needed[near_items]]]
            rows = []
            for d, k in pairs:
                n = len(items[k])
                covered = covered_words(items[k], words.hashes[words.first[d]:words.first[d + 1]], min(min_run, n))
                if 100 * covered >= percent * n:
                    rows.append((batch["doc_id"][d].as_py(), ids[k], n, covered))
            columns = list(zip(*rows)) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "item_id", "n_words", "n_covered"])
    return leaks


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_run: int = 3, percent: int = 80) -> DataFrame:
    """Documents that hold at least ``percent`` of the words of a benchmark item.

    Returns ``doc_id``, ``item_id``, ``n_words`` of the item and ``n_covered``, one row per
    pair found. Words are runs of letters and digits in any case. Runs of
    ``min_run`` words or more count as held, in any order. Null and empty texts match nothing.

    The benchmark is taken in blocks of bounded size, each sent to every task; a larger
    benchmark means more passes over the documents, not more memory.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = max(1, math.ceil(size / BLOCK_ITEMS_BYTES))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = []
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).toArrow()
        texts = pa.concat_arrays([c.cast(pa.string()) for c in rows["text"].chunks]) if len(rows) else pa.array([], pa.string())
        found.append(docs.mapInArrow(_leaks(rows["item_id"].to_pylist(), texts, min_run, percent),
                                     "doc_id long, item_id long, n_words long, n_covered long"))
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.union(more)
    return leaks


def document_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that leaked into it."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
