"""Detection and removal of periodic word runs, such as a phrase repeated over and over.

A *run* is a stretch of consecutive words with smallest period ``p`` (words ``p`` apart are
equal) that no neighbouring word extends. Every run has a root of ``p`` words that is a
Lyndon word, and that root is the longest Lyndon word starting at its place under one of two
opposite orders of the words. So the candidates are the longest Lyndon words at every place,
two for each word of the text. Each is extended both ways by common-extension queries: to
the right in the suffix tree of the text, to the left in that of its reversal. The trees are
built by Ukkonen's method, and a range minimum over their Euler tour gives each query's
lowest common ancestor in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from sievekit.llm.words import blocks

# Words of repetitive stretches that one pair of trees holds; a longer stretch stands alone.
TREE_WORDS = 50_000
RUN_TYPE = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


class SuffixTree:
    """Ukkonen's suffix tree of a list of numbers that ends in its only 0."""

    def __init__(self, text: list[int]) -> None:
        width = max(text) + 1
        size = len(text)
        start, stop, link = [0], [0], [0]
        edges: dict[int, int] = {}
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                key = node * width + text[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(start)
                    start.append(i)
                    stop.append(size)
                    link.append(0)
                    link[unlinked] = node
                    unlinked = 0
                else:
                    span = (stop[child] if stop[child] < i + 1 else i + 1) - start[child]
                    if length >= span:
                        edge += span
                        length -= span
                        node = child
                        continue
                    if text[start[child] + length] == symbol:
                        length += 1
                        link[unlinked] = node
                        break
                    # Split the edge where the text takes another way, and hang a leaf there.
                    inner = edges[key] = len(start)
                    start += (start[child], i)
                    stop += (start[child] + length, size)
                    link += (0, 0)
                    start[child] += length
                    edges[inner * width + text[start[child]]] = child
                    edges[inner * width + symbol] = inner + 1
                    link[unlinked] = inner
                    unlinked = inner
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
            link[0] = 0
        self.size = size
        keys = np.fromiter(edges, np.int64, len(edges))
        children = np.fromiter(edges.values(), np.int64, len(edges))
        order = np.argsort(keys)
        parents = keys[order] // width
        self.children = children[order].tolist()
        self.first = np.searchsorted(parents, np.arange(len(start) + 1)).tolist()
        self.spans = (np.array(stop) - np.array(start)).tolist()

    def tour(self, upwards: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in the order of an Euler tour, and the depth of the turn before each one.

        The turn between two neighbouring leaves is their lowest common ancestor; its depth is
        the length of the suffixes' common beginning. ``upwards`` visits children by rising
        symbols, else by falling ones; the end mark comes first either way.
        """
        first, children, spans, size = self.first, self.children, self.spans, self.size
        suffixes, turns = [], []
        stack = [(0, 0, 0)]
        while stack:
            node, depth, turn = stack.pop()
            below = children[first[node]:first[node + 1]]
            if not below:
                suffixes.append(size - depth)
                turns.append(turn)
                continue
            if upwards:
                below.reverse()
            elif spans[below[0]] == 1 and first[below[0]] == first[below[0] + 1]:
                # A leaf of one symbol is the end mark's.
                below.append(below.pop(0))
            last = below.pop()
            for child in below:
                stack.append((child, depth + spans[child], depth))
            stack.append((last, depth + spans[last], turn))
        return np.array(suffixes), np.array(turns)


class CommonExtension:
    """Length of the common beginning of any two suffixes, from the turns of an Euler tour."""

    def __init__(self, suffixes: np.ndarray, turns: np.ndarray) -> None:
        self.place = np.empty(len(suffixes), np.int64)
        self.place[suffixes] = np.arange(len(suffixes))
        self.least = [turns.astype(np.int32)]
        while 2 << len(self.least) - 1 <= len(turns):
            row, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(row[:-half], row[half:]))

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Common lengths for pairs of different suffixes."""
        a, b = self.place[one], self.place[other]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.zeros(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return found


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For each suffix the next one that sorts before it: where its longest Lyndon word ends."""
    ends = [0] * len(rank)
    open_: list[int] = []
    for i, value in enumerate(rank):
        while open_ and rank[open_[-1]] > value:
            ends[open_.pop()] = i
        open_.append(i)
    return np.array(ends)


class Runs(NamedTuple):
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def find_runs(symbols: np.ndarray, min_words: int, min_repeats: int) -> Runs:
    """All runs of ``symbols`` (positive numbers) with enough words and repeats of their root."""
    n = len(symbols)
    ahead = SuffixTree([*symbols.tolist(), 0])
    suffixes, turns = ahead.tour()
    right = CommonExtension(suffixes, turns)
    opposite = np.empty(n + 1, np.int64)
    opposite[ahead.tour(upwards=False)[0]] = np.arange(n + 1)
    left = CommonExtension(*SuffixTree([*symbols[::-1].tolist(), 0]).tour())
    found = []
    for rank in (right.place, opposite):
        stop = _next_smaller(rank.tolist())[:n]
        start = np.arange(n)
        period = stop - start
        # Suffix n - i of the reversal reads leftwards from the word before i.
        begin = start - left(n - start, n - stop)
        end = stop + right(start, stop)
        keep = end - begin >= np.maximum(min_words, min_repeats * period)
        found.append(np.stack([begin, end - begin, period], 1)[keep])
    return Runs(*np.unique(np.concatenate(found), axis=0).T)


def repetitive_words(group: np.ndarray, word: np.ndarray, min_words: int, min_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that can lie in a run, and the stretch each belongs to.

    Within a run every word occurs at least ``min_repeats`` times. So a word that is rarer in
    its stretch ends the stretch there; this repeats on the shorter stretches until nothing
    changes, and loses no run.
    """
    at = np.arange(len(word))
    while len(at):
        _, which, count = np.unique(group * (int(word.max()) + 1) + word, return_inverse=True, return_counts=True)
        stays = count[which] >= min_repeats
        whole = stays.all()
        at, group, word = at[stays], group[stays], word[stays]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(group) != 0)
        group = np.cumsum(new) - 1
        long = np.bincount(group)[group] >= min_words if len(at) else stays[:0]
        if whole and long.all():
            break
        at, group, word = at[long], group[long], word[long]
    return at, group


def _runs_of_block(words: pa.Array, sizes: np.ndarray, min_words: int, min_repeats: int) -> Runs:
    """Runs of all texts of a block; starts count through the whole block."""
    ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    at, stretch = repetitive_words(np.repeat(np.arange(len(sizes)), sizes), ids, min_words, min_repeats)
    if not len(at):
        return Runs(*np.zeros((3, 0), np.int64))
    edges = np.append(np.flatnonzero(np.append(True, np.diff(stretch) != 0)), len(at))
    found, first = [], 0
    while first < len(edges) - 1:
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + TREE_WORDS, "right")) - 1)
        places = at[edges[first]:edges[last]]
        # Between two stretches stands a symbol of its own, which no run can cross.
        inner = edges[first + 1:last] - edges[first]
        symbols = np.unique(ids[places], return_inverse=True)[1] + 1
        marks = symbols.max() + 1 + np.arange(len(inner))
        runs = find_runs(np.insert(symbols, inner, marks), min_words, min_repeats)
        found.append(Runs(np.insert(places, inner, -1)[runs.start], runs.length, runs.period))
        first = last
    return Runs(*map(np.concatenate, zip(*found)))


def collapse_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """Find the periodic runs of every whole ``text`` and cut each down to its first period.

    Words are separated by ASCII white space. A run counts if it has at least ``min_words`` (2
    or more) words and ``min_repeats`` (2 or more) times its smallest period. The result has all rows and
    columns of ``docs``, and ``runs``, an array of (``start``, ``length``, ``period``) in words by
    start, then period, and ``collapsed``, the words that no run repeats, joined by one space.
    A null or empty text has no runs and collapses to the empty text; repeated rows are treated
    alike, and columns with these two names are replaced. Nothing is shuffled. Trees are built
    only over stretches whose words all recur often enough, many short ones at a time; the
    memory of a task grows with the longest such stretch, by about 600 bytes a word.
    """
    if min_words < 2 or min_repeats < 2:
        raise ValueError("a run has at least 2 words and 2 periods")
    docs = docs.drop("runs", "collapsed")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts = [(raw or b"").split() for raw in batch["text"].cast(pa.binary()).to_pylist()]
            sizes = np.array([len(words) for words in texts], np.int64)
            all_words = pa.array([word for words in texts for word in words], pa.binary())
            runs = _runs_of_block(all_words, sizes, min_words, min_repeats)
            order = np.lexsort((runs.period, runs.start))
            start, length, period = (column[order] for column in runs)
            first = np.append(0, np.cumsum(sizes))
            of_text = np.searchsorted(start, first)
            # Count the runs that repeat each word: up where the second period starts, down at the end.
            change = np.zeros(len(all_words) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            repeated = np.cumsum(change) > 0
            for i in np.flatnonzero(np.diff(of_text)).tolist():
                texts[i] = [word for word, drop in zip(texts[i], repeated[first[i]:first[i + 1]].tolist()) if not drop]
            start = start - np.repeat(first[:-1], np.diff(of_text))
            rows = pa.StructArray.from_arrays([pa.array(column) for column in (start, length, period)], RUN_TYPE.names)
            batch = batch.append_column("runs", pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), rows))
            yield batch.append_column("collapsed", pa.array([b" ".join(words) for words in texts], pa.binary()).cast(pa.string()))

    schema = StructType([*docs.schema.fields, StructField("runs", ArrayType(RUN_TYPE)), StructField("collapsed", StringType())])
    return docs.mapInArrow(collapse, schema)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest one, and digests of all runs and of the kept text.

    ``collapsed`` comes from :func:`collapse_runs` and has a ``doc_id``. Of equally long runs the
    first counts, then the one with the smaller period; without runs the longest is null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[name].cast("string") for name in RUN_TYPE.names]))
    found = collapsed.select("doc_id", "runs", "collapsed", longest.alias("longest"), F.concat_ws("\n", lines, F.array(F.lit(""))).alias("lines"))
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), length.alias("length"),
        period.alias("period"), F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
