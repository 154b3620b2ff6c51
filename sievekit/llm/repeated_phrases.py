"""Removal of word passages that an earlier document already holds.

A phrase is a run of ``size`` words. Each phrase has a seed, the five words in it with the
smallest hash, so equal phrases have equal seeds. Only seeds found in several documents
lead to phrases worth comparing. The text around them is dealt to shards by seed. Each
shard confirms the phrases that recur, compiles them into an Aho-Corasick automaton and
streams its text through it to locate every occurrence. A document thus meets only the
automata that hold phrases of its own, and the work grows with the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sievekit.llm.words import Words, _mixed, as_long, blocks, cut_words, gram_starts, window_hashes
from sievekit.session import read_table

SEED = 5


def phrase_seeds(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each phrase, and of its seed: the run of SEED words with the smallest hash."""
    at = gram_starts(words, size)
    if not len(at):
        return at, at
    seeds = window_hashes(words.hashes, SEED)
    return at, at + sliding_window_view(seeds, size - SEED + 1)[at].argmin(axis=1)


def _seed_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = cut_words(batch["text"])
            at = np.unique(phrase_seeds(words, size)[1])
            doc, seeds = np.searchsorted(words.first, at, "right") - 1, window_hashes(words.hashes, SEED)[at]
            # A seed that a document repeats counts once.
            order = np.lexsort((seeds, doc))
            doc, seeds = doc[order], seeds[order]
            new = (np.diff(doc, prepend=-1) != 0) | np.append(True, seeds[1:] != seeds[:-1])[:len(doc)]
            yield pa.RecordBatch.from_pydict({"seed": as_long(seeds[new]), "doc_id": batch["doc_id"].take(pa.array(doc[new]))})
    return rows


def _piece_rows(size: int):
    """The text around each shared seed, which holds all phrases with that seed.

    Where a piece occurs in several documents of a block, only that of the smallest id needs
    to travel; the others are known to repeat it.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            batch = batch.filter(batch["doc_id"].is_valid())
            words = cut_words(batch["text"])
            at, seed = phrase_seeds(words, size)
            hashes = window_hashes(words.hashes, SEED)
            shared = np.isin(hashes[seed], batch["seeds"].flatten().to_numpy().view(np.uint64))
            at, seed = at[shared], seed[shared]
            first = np.flatnonzero((np.diff(seed, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
            start, n = at[first], np.diff(np.append(first, len(at)))
            doc = np.searchsorted(words.first, start, "right") - 1
            raw, ids = words.data.tobytes(), batch["doc_id"].to_numpy()[doc]
            pieces = [raw[a:b] for a, b in zip(words.starts[start].tolist(), words.ends[start + n + size - 2].tolist())]
            least: dict[bytes, int] = {}
            for piece, i in zip(pieces, ids.tolist()):
                if i <= least.get(piece, i):
                    least[piece] = i
            repeats = np.array([least[piece] < i for piece, i in zip(pieces, ids.tolist())], bool)
            row = batch["row"].to_numpy()[doc]
            yield pa.RecordBatch.from_pydict({
                "seed": as_long(np.where(repeats, _mixed(row.view(np.uint64)), hashes[seed[first]])),
                "doc_id": pa.array(ids), "row": pa.array(row),
                "start": pa.array((start - words.first[doc]).astype(np.int32)), "n": pa.array(n.astype(np.int32)),
                "piece": pa.array([None if r else p for r, p in zip(repeats.tolist(), pieces)], pa.binary())})
    return rows


class PhraseShard:
    """Finds recurring phrases in pieces that arrive sorted by seed and document id.

    Pieces are taken a batch at a time. Only while a seed's pieces go on in the next batch
    are its phrases remembered, each with the smallest id that holds it.
    """

    def __init__(self, size: int):
        self.size, self.seed, self.held = size, None, {}

    def repeated(self, seeds: list[int], ids: list[int], pieces: list[bytes]) -> list[list[int]]:
        """For each piece, the places of its phrases that a smaller id holds as well."""
        size, held = self.size, self.held if self.seed == seeds[0] else {}
        # Each distinct word of the batch becomes one character, so the automaton reads words.
        letters: dict[bytes, str] = {}
        split = [piece.split() for piece in pieces]
        texts = ["".join([letters.setdefault(w, chr(len(letters) + (0x800 if len(letters) >= 0xD000 else 0) + 1))
                          for w in words]) for words in split]
        first: dict[str, int] = {}
        recurring: set[str] = set()
        for i, words, text in zip(ids, split, texts):
            for k in range(len(text) - size + 1):
                phrase = text[k:k + size]
                if phrase not in first:
                    first[phrase] = held.get(b" ".join(words[k:k + size]), i) if held else i
                if first[phrase] != i:
                    recurring.add(phrase)
                    first[phrase] = min(first[phrase], i)
        if seeds[-1] != self.seed:
            self.seed, self.held = seeds[-1], {}
        for seed, i, words in zip(reversed(seeds), reversed(ids), reversed(split)):
            if seed != self.seed:
                break
            for k in range(len(words) - size + 1):
                phrase = b" ".join(words[k:k + size])
                self.held[phrase] = min(i, self.held.get(phrase, i))
        if not recurring:
            return [[] for _ in ids]
        automaton = ahocorasick.Automaton()
        for phrase in recurring:
            automaton.add_word(phrase, first[phrase])
        automaton.make_automaton()
        return [[end - size + 1 for end, holder in automaton.iter(text) if holder < i] for i, text in zip(ids, texts)]


def _located(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = PhraseShard(size)
        for batch in batches:
            if not len(batch):
                continue
            known = batch["piece"].is_null()
            told, met = batch.filter(known), batch.filter(pc.invert(known))
            found = [range(a, a + k) for a, k in zip(told["start"].to_pylist(), told["n"].to_pylist())]
            if len(met):
                starts = shard.repeated(*(met[c].to_pylist() for c in ("seed", "doc_id", "piece")))
                found += [[k + a for k in places] for places, a in zip(starts, met["start"].to_pylist())]
            full = pa.array([len(places) > 0 for places in found], pa.bool_())
            yield pa.RecordBatch.from_pydict({
                **{c: pa.concat_arrays([told[c], met[c]]).filter(full) for c in ("doc_id", "row")},
                "starts": pa.array([np.array(places, np.int32) for places in found if len(places)], pa.list_(pa.int32()))})
    return rows


def _without_phrases(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, removed = [], [], []
            for text, row, found in zip(*(batch[c].to_pylist() for c in ("text", "row", "found"))):
                words = (text or "").encode().split()
                starts = [k for other in found or () if other["row"] == row for k in other["starts"]]
                if starts:
                    edges = np.zeros(len(words) + 1, np.int64)
                    starts = np.unique(np.array(starts))
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + size, -1)
                    kept = [w for w, over in zip(words, np.cumsum(edges)[:-1].tolist()) if not over]
                else:
                    kept = words
                texts.append(b" ".join(kept).decode())
                before.append(len(words))
                removed.append(len(words) - len(kept))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "text": pa.array(texts, pa.string()),
                "n_words": pa.array(before, pa.int64()), "n_removed": pa.array(removed, pa.int64())})
    return rows


def drop_repeated_phrases(docs: DataFrame, size: int = 13) -> DataFrame:
    """Remove every word covered by a run of ``size`` words that a document of smaller id holds too.

    ``docs`` has ``doc_id`` (long) and ``text``. Returns for each row ``doc_id``, the ``text`` of the
    words that stay, joined by one space, ``n_words`` before and ``n_removed``. Words are runs
    without ASCII white space. Phrases are judged on the input, not on what is left of it.
    Null and empty texts have no words. A row without an id keeps all its words and
    takes none from others. Rows with the same id don't shorten each other.
    """
    # Texts are shuffled once, by a key that is never null, and serve both joins below.
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc"),
                       F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("row"))
    seeds = docs.select("doc_id", "text").mapInArrow(_seed_rows(size), "seed long, doc_id long").where("doc_id is not null")
    # A document has a row for each of its many seeds, so even a passage that a third of all
    # documents share puts only a small part of the rows under one seed.
    same = Window.partitionBy("seed")
    near = (seeds.select("seed", "doc_id", (F.min("doc_id").over(same) < F.max("doc_id").over(same)).alias("shared"))
            .where("shared").groupBy(F.col("doc_id").alias("doc")).agg(F.collect_list("seed").alias("seeds")))
    found = (docs.join(near, "doc").select("doc_id", "text", "row", "seeds")
             .mapInArrow(_piece_rows(size), "seed long, doc_id long, row long, start int, n int, piece binary")
             .repartition("seed").sortWithinPartitions("seed", "doc_id")
             .mapInArrow(_located(size), "doc_id long, row long, starts array<int>")
             .groupBy(F.col("doc_id").alias("doc")).agg(F.collect_list(F.struct("row", "starts")).alias("found")))
    schema = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                         StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return (docs.join(found, "doc", "left").select("doc_id", "text", "row", "found")
            .mapInArrow(_without_phrases(size), schema))


def document_phrase_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its words, those removed as repeated, and a digest of the rest."""
    found = drop_repeated_phrases(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
