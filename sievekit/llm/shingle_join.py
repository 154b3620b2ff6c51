"""Near-duplicate texts: a Jaccard join of word shingles through parity sketches.

Two sets with a Jaccard similarity of ``s`` or more differ in at most
``(|A| + |B|) * (1 - s) / (1 + s)`` shingles. A sketch spreads a set over more parts than
that, so some parts hold the same shingles in both sets. Each part keeps parities:
the XOR of its shingles' hashes, which is equal for equal parts and serves as join key, and
a word in which each shingle flips one bit. The Hamming distance of two sketches made of
those words never exceeds the number of shingles in which the sets differ, so it
rules out most candidates before the sets themselves are compared. Parts that many texts
have in common, such as those of a widely shared passage, are left out as join keys as far as
the bound allows. Sets that link have several keys in common, so texts that merely share a
phrase never become candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sievekit.llm.components import Forest, connected_components
from sievekit.llm.words import (_mixed, as_long, blocks, cut_words, gram_starts, group_bounds, whole_groups,
                                window_hashes)
from sievekit.operators.bloom import build_bloom, mark_contains, might_contain
from sievekit.session import materialize, read_table

# Documents of a tile. Each document's text is sent to every pair of tiles that holds its own.
TILE = 4_000
GROUP = ["cluster", "band", "pair"]
# Documents under a key up to which all their pairs are listed.
CROWD = 16
# Keys share this many counters, so the table of their frequencies has the same size for any input.
COUNTERS = 1 << 17
FILTER_BITS = 1 << 24


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and where each set starts.

    A text with fewer than ``size`` words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    words = cut_words(texts, lower=True)
    counts = np.diff(words.first)
    at = gram_starts(words, size)
    owner = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    hashes = window_hashes(words.hashes, size)[at]
    for k in np.flatnonzero((counts > 0) & (counts < size)):
        short = window_hashes(words.hashes[words.first[k]:words.first[k + 1]], int(counts[k]))
        owner, hashes = np.append(owner, k), np.append(hashes, short + np.uint64(counts[k]))
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def max_difference(total: np.ndarray, percent: int) -> np.ndarray:
    """Most shingles in which two sets of ``total`` members together may differ and still link."""
    return total * (100 - percent) // (100 + percent)


def size_band(n: np.ndarray, percent: int) -> np.ndarray:
    """Band of set sizes; sets that link lie in the same band or in neighbouring ones."""
    return np.floor(np.log(np.maximum(n, 1)) / np.log(100 / percent) + 1e-9).astype(np.int64)


def band_parts(band: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Most shingles in which two sets of a band or less may differ, and the parts of its sketches.

    There are half as many parts again as differences, so sets that link agree in many parts
    and may leave out their most common ones.
    """
    largest = np.ceil((100 / percent) ** (band + 1.0) + 1e-6)
    apart = np.floor(2 * largest * (100 - percent) / (100 + percent)).astype(np.int64)
    return apart, apart + 1 + (apart + 1) // 2


def shared_keys(apart: np.ndarray) -> np.ndarray:
    """Join keys that two sets which link have in common at least."""
    return 1 + apart // 6


def part_keys(hashes: np.ndarray, n: np.ndarray, band: np.ndarray,
              percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sketch parts of sets of ``n`` shingles each: join key, owner, whether the part is empty, and ``apart``."""
    apart, parts = band_parts(band, percent)
    start = np.cumsum(parts) - parts
    slot = np.repeat(start, n) + ((hashes >> np.uint64(33)).astype(np.int64) % np.repeat(parts, n))
    parity = np.zeros(int(parts.sum()), np.uint64)
    np.bitwise_xor.at(parity, slot, _mixed(hashes))
    label = (np.repeat(band, parts) << 32 | np.arange(len(parity)) - np.repeat(start, parts)).astype(np.uint64)
    return _mixed(parity ^ _mixed(label)), np.repeat(np.arange(len(n)), parts), parity == 0, apart


def _key_counts(size: int, percent: int):
    """How often the keys of all sets fall on each of ``COUNTERS`` counters."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in blocks(batches):
            hashes, first = shingle_sets(batch["text"], size)
            n = np.diff(first)
            for step in (0, 1):
                keys, _, empty, _ = part_keys(hashes, n, size_band(n, percent) + step, percent)
                counts += np.bincount((keys[~empty] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"counter": pa.array(at.astype(np.int32)), "n": pa.array(counts[at])})
    return rows


def _set_rows(size: int, percent: int, counts: np.ndarray):
    """Set size, a 128-bit digest of the set, and its join keys in its own and the next band.

    Sets that link differ in no more parts than shingles, and a set knows from its own size how large its
    partners in a band can be. So it keeps that many of its rarest parts and ``need`` more, in an order
    that is the same for all sets: two sets that link still have ``need`` in common. Of two sets
    in neighbouring bands, the larger ``need`` holds.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            hashes, first = shingle_sets(batch["text"], size)
            n = np.diff(first)
            digests = [np.add.reduceat(np.append(h, np.uint64(0)), first[:-1]) * (n > 0).astype(np.uint64)
                       for h in (hashes, _mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)))] if len(n) else [hashes] * 2
            kept, owners = [], []
            for step in (0, 1):
                keys, owner, empty, apart = part_keys(hashes, n, size_band(n, percent) + step, percent)
                order = np.lexsort((keys, counts[(keys % np.uint64(COUNTERS)).astype(np.int64)], empty, owner))
                keys, owner = keys[order], owner[order]
                rank = np.arange(len(keys)) - np.searchsorted(owner, owner)
                differ = np.minimum(apart, max_difference(n + n * 100 // percent, percent))
                used = (rank < (differ + shared_keys(apart))[owner]) & (n > 0)[owner]
                kept.append(keys[used])
                owners.append(owner[used])
            owner = np.concatenate(owners)
            order = np.argsort(owner, kind="stable")
            ends = np.searchsorted(owner[order], np.arange(len(n) + 1))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_shingles": pa.array(n, pa.int64()),
                "a": as_long(digests[0]), "b": as_long(digests[1]),
                "need": pa.array(shared_keys(band_parts(size_band(n, percent), percent)[0]), pa.int32()),
                "keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), as_long(np.concatenate(kept)[order]))})
    return rows


def _tile_links(size: int, percent: int):
    """Link the texts of each pair of tiles, and yield a forest with the same components."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, GROUP):
            forest = Forest()
            bounds = group_bounds(table, GROUP)
            for start, end in zip(bounds[:-1], bounds[1:]):
                link_similar(table.slice(start, end - start), size, percent, forest)
            a, b = forest.edges()
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return links


def link_similar(group: pa.Table, size: int, percent: int, forest: Forest) -> None:
    """Join in ``forest`` the texts of a group whose similarity reaches ``percent`` out of 100."""
    ids = group["doc_id"].to_pylist()
    # Cut block by block: the sets are small next to what cutting words takes.
    sets = [shingle_sets(batch["text"], size) for batch in blocks(group.select(["text"]).to_batches())]
    hashes = np.concatenate([found for found, _ in sets])
    n = np.concatenate([np.diff(first) for _, first in sets])
    first = np.append(0, np.cumsum(n))
    width = 64 * max(1, int(n.max()) // 8)
    sketch = np.zeros((len(ids), width // 64), np.uint64)
    spot = (hashes % np.uint64(width)).astype(np.int64)
    np.bitwise_xor.at(sketch, (np.repeat(np.arange(len(ids)), n), spot >> 6),
                      np.uint64(1) << (spot & 63).astype(np.uint64))
    group_of = np.arange(len(ids))
    for k in range(1, len(ids)):
        total = n[:k] + n[k]
        apart = np.bitwise_count(sketch[:k] ^ sketch[k]).sum(axis=1, dtype=np.int64)
        near = np.flatnonzero(apart * (100 + percent) <= total * (100 - percent))
        # Texts already in one group with this one need no comparison.
        while len(near := near[group_of[near] != group_of[k]]):
            j, near = near[0], near[1:]
            shared = len(np.intersect1d(hashes[first[j]:first[j + 1]], hashes[first[k]:first[k + 1]],
                                        assume_unique=True))
            if 100 * shared >= percent * (n[j] + n[k] - shared):
                forest.link(ids[j], ids[k])
                group_of[group_of == group_of[j]] = group_of[k]


def without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose ``doc_id`` is not in ``ids``. Only rows that a filter can't tell from those are shuffled."""
    node = F.col("doc_id").cast("string")
    marked = mark_contains(rows, build_bloom(ids, node, FILTER_BITS), node)
    return marked.where("not maybe").union(marked.where("maybe").join(ids.distinct(), "doc_id", "left_anti").select(marked.columns)).drop("maybe")


def candidate_ties(sets: DataFrame) -> DataFrame:
    """Ties ``a``-``b`` that keep all sets which may link in one component.

    ``sets`` has ``doc_id``, ``keys`` and ``need``, the keys that it has in common with any set it links
    with. Under keys of up to ``CROWD`` sets, pairs are counted. Keys of more sets are not: a pair
    may have as many of those in common as the set that has fewer. Where that could be all it needs, both
    sets are crowded, and all crowded sets under such a key are tied in a row.
    """
    keyed = sets.select("doc_id", "need", F.explode("keys").alias("key"))
    shared = materialize(keyed.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1"))
    popular = shared.where(F.col("n") > CROWD)
    skipped = materialize(popular.groupBy("doc_id", "need").agg(F.count("*").alias("skipped")))
    sides = (shared.where(F.col("n") <= CROWD).join(skipped.select("doc_id", "skipped"), "doc_id", "left")
             .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("doc_id", "need", F.coalesce("skipped", F.lit(0)).alias("skipped")))).alias("sides")))
    pairs = (sides.select("sides", F.posexplode("sides").alias("at", "x"))
             .select("x", F.explode(F.expr("slice(sides, at + 2, size(sides))")).alias("y"))
             .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"),
                     (F.greatest("x.need", "y.need") - F.least("x.skipped", "y.skipped")).alias("least"))
             .groupBy("a", "b", "least").agg(F.count("*").alias("n")).where("n >= least").select("a", "b"))
    before = F.expr("lag(doc_id) over (partition by key order by doc_id)")
    crowded = popular.join(skipped.where("skipped >= need").select("doc_id"), "doc_id", "left_semi")
    return pairs.union(crowded.select(before.alias("a"), F.col("doc_id").alias("b")).where("a is not null"))


def _placed(clusters: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``doc_id`` and :data:`GROUP`: the groups in which each clustered document is compared.

    Only sets of the same or neighbouring size bands can link. So a cluster of more than
    ``TILE`` documents is first split by size, each part holding two neighbouring bands, and
    only then into pairs of tiles.
    """
    total = clusters.groupBy("component").agg(F.count("*").alias("total"))
    band = F.floor(F.log("n_shingles") / F.log(F.lit(100 / percent)) + 1e-9).cast("int")
    parts = (clusters.join(total, "component").join(sizes, "doc_id").select(
        "doc_id", F.col("component").alias("cluster"),
        F.explode(F.when(F.col("total") > TILE, F.array(band, band - 1)).otherwise(F.array(F.lit(0)))).alias("band")).distinct())
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    counted = parts.join(parts.groupBy("cluster", "band").agg(F.count("*").alias("n")), ["cluster", "band"])
    # The pair of tiles (x, y), x <= y, is numbered x * tiles + y.
    return (counted.select("doc_id", "cluster", "band", tiles.alias("tiles"), F.pmod(F.xxhash64("doc_id"), tiles).cast("int").alias("tile"))
            .select("doc_id", "cluster", "band", F.explode(F.expr(
                "transform(sequence(0, tiles - 1), t -> least(t, tile) * bigint(tiles) + greatest(t, tile))")).alias("pair")))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` has ``doc_id`` (long) and ``text``. Returns for every row ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id reachable over links. Words are
    runs without ASCII white space, A-Z in lower case. Null and empty texts have no shingles
    and link with nothing. Rows with the same ``doc_id`` are one node; a row without an id
    gets a null component.

    Documents that share enough sketch parts form clusters, which contain every link. A cluster
    is compared in pairs of tiles of about ``TILE`` texts, so that a group of copies of any
    size is spread over many tasks and only a forest of its links is ever written.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = np.zeros(COUNTERS, np.int64)
    for row in docs.select("text").mapInArrow(_key_counts(size, percent), "counter int, n long").groupBy("counter").sum("n").collect():
        counts[row[0]] = row[1]
    sets = materialize(docs.mapInArrow(_set_rows(size, percent, counts),
                                       "doc_id long, n_shingles long, a long, b long, need int, keys array<long>"))
    linked = sets.where("n_shingles > 0 and doc_id is not null")
    # Equal sets are one node from here on: their smallest id.
    equal = linked.groupBy("a", "b", "n_shingles").agg(F.min("doc_id").alias("least"))
    copies = materialize(linked.select("doc_id", "a", "b", "n_shingles").join(equal, ["a", "b", "n_shingles"])
                         .where("doc_id != least").select("doc_id", "least"))
    firsts = without(linked, copies.select("doc_id"))
    clusters = connected_components(candidate_ties(firsts))
    placed = materialize(_placed(clusters.withColumnRenamed("id", "doc_id"), linked.select("doc_id", "n_shingles").distinct(), percent))
    # Most texts are in no cluster; a filter of fixed size keeps them out of the shuffle.
    node = F.col("doc_id").cast("string")
    clustered = might_contain(docs, build_bloom(clusters.select(F.col("id").alias("doc_id")), node, FILTER_BITS), node)
    links = (clustered.join(placed, "doc_id").repartition(*GROUP).sortWithinPartitions(*GROUP)
             .mapInArrow(_tile_links(size, percent), "a long, b long"))
    found = connected_components(links.union(copies.select("least", "doc_id")))
    return (sets.select("doc_id", "n_shingles").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"), size=3, percent=90)
