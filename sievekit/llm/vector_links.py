"""Near-duplicate vectors: cross-polytope hashing, multiprobe buckets and verified pairs.

A vector is turned by random signs and fast Hadamard transforms; the axis it then lies
closest to, with its direction, is one hash value. Each table joins a few such values into
a bucket, and every vector also enters the bucket next to its own, where the least certain
value is replaced by its runner-up. Vectors that meet in a bucket are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.llm.components import Forest, connected_components
from sievekit.llm.words import _mixed, as_long, group_bounds, whole_groups
from sievekit.session import materialize, read_table

TILE = 1_000
# Measured for pairs at a cosine of 0.95, from below: they meet in a table of ``w`` hash values
# with a chance of 0.7 ** (w - 1).
_SAME_VALUE = 0.7


def rotated(x: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform; rows are padded to a power of two."""
    size = 1 << max(0, x.shape[1] - 1).bit_length()
    signs = np.random.default_rng(seed).integers(0, 2, (3, size)) * 2.0 - 1
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    for sign in signs:
        x, half = x * sign, 1
        while half < size:
            x = x.reshape(len(x), -1, 2, half)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), size)
            half *= 2
    return x


def bucket_keys(x: np.ndarray, tables: int, width: int) -> np.ndarray:
    """Keys of the buckets that each vector enters: two for each table."""
    rows, keys = np.arange(len(x)), []
    for table in range(tables):
        values, second, gaps = [], [], []
        for k in range(width):
            y = rotated(x, table * width + k)
            size = np.abs(y)
            best = size.argmax(axis=1)
            top = size[rows, best].copy()
            size[rows, best] = -1
            other = size.argmax(axis=1)
            values.append(best * 2 + (y[rows, best] > 0))
            second.append(other * 2 + (y[rows, other] > 0))
            gaps.append(top - size[rows, other])
        values = np.array(values)
        near = values.copy()
        weak = np.argmin(gaps, axis=0)
        near[weak, rows] = np.array(second)[weak, rows]
        for places in (values, near):
            key = np.full(len(x), table * 1_000_003 + x.shape[1], np.uint64)
            for value in places:
                key = _mixed(key * np.uint64(0x9E3779B97F4A7C15) + value.astype(np.uint64))
            keys.append(key)
    return np.array(keys).T.reshape(len(x), -1)


def unit_rows(vectors: pa.Array) -> list[np.ndarray | None]:
    """Each vector in double precision at length 1; None for one that has no direction."""
    out = []
    for vector in vectors.to_pylist():
        x = np.array(vector if vector else [0.0], float)
        # Scaling by the largest component first keeps extreme values finite.
        x = x / np.abs(x).max() if np.isfinite(x).all() and x.any() else None
        out.append(None if x is None else x / np.linalg.norm(x))
    return out


def _hash_rows(tables: int, width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = unit_rows(batch["embedding"])
            for size in sorted({len(v) for v in vectors if v is not None}):
                at = [k for k, v in enumerate(vectors) if v is not None and len(v) == size]
                x = np.array([vectors[k] for k in at])
                keys = bucket_keys(x, tables, width)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch["vec_id"].take(pa.array(at)),
                    "unit": pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * size, x.ravel()),
                    "keys": pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * keys.shape[1],
                                                     as_long(keys.ravel()))})
    return rows


def _bucket_links(tables: int, width: int, cosine: float):
    """Links within each bucket: per vector how many start here, and a forest of them."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key", "pair"]):
            bounds = group_bounds(table, ["key", "pair"])
            counts: dict[int, int] = {}
            forest = Forest()
            for start, end in zip(bounds[:-1], bounds[1:]):
                if end - start < 2:
                    continue
                group = table.slice(start, end - start)
                ids, tile = group["vec_id"].to_numpy(), group["tile"].to_numpy()
                x = group["unit"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
                close = np.triu(x @ x.T >= cosine, 1)
                if tile[0] != tile[-1] or (tile != tile[0]).any():
                    close &= tile[:, None] != tile[None, :]
                a, b = np.nonzero(close)
                if not len(a):
                    continue
                # A pair may meet in many buckets; it counts in the first, in the order that the
                # vector with the larger id has them.
                keys, key = bucket_keys(x, tables, width), np.uint64(group["key"][0].as_py() & 0xFFFFFFFFFFFFFFFF)
                first = np.full(len(a), True)
                for k in range(0, len(a), 100_000):
                    u, v = keys[a[k:k + 100_000]], keys[b[k:k + 100_000]]
                    common = np.stack([(u == v[:, [c]]).any(axis=1) for c in range(v.shape[1])], axis=1)
                    first[k:k + 100_000] = v[np.arange(len(v)), common.argmax(axis=1)] == key
                for i, n in zip(*np.unique(np.concatenate([a[first], b[first]]), return_counts=True)):
                    counts[int(ids[i])] = counts.get(int(ids[i]), 0) + int(n)
                for i, j in zip(ids[a[first]].tolist(), ids[b[first]].tolist()):
                    forest.link(i, j)
            yield pa.RecordBatch.from_pydict({
                "a": pa.array(counts.keys(), pa.int64()), "n": pa.array(counts.values(), pa.int64()),
                "b": pa.array([forest.root(i) for i in counts], pa.int64())})
    return links


def link_vectors(vectors: DataFrame, cosine: float = 0.95, misses: float = 0.002) -> DataFrame:
    """Link vectors whose cosine reaches ``cosine``, and group them.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (an array of numbers). Returns for every
    row ``vec_id``, ``n_links``, the number of other vectors linked directly, ``component_id``,
    the smallest id reachable over links, and ``kept``, whether that is the vector itself.
    Vectors that are null, empty, zero or not finite, and vectors of different lengths,
    don't link. Rows with the same id count as one vector; rows without an id link with
    nothing and are not kept. Hash tables are added until a pair at a cosine of 0.95 is
    missed with a chance below ``misses``; no pair below ``cosine`` is ever linked.

    A bucket of more than ``TILE`` vectors is compared in pairs of tiles spread over many tasks.
    """
    single = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null")
              .groupBy("vec_id").agg(F.min_by("embedding", F.xxhash64("embedding")).alias("embedding")))
    # Longer hash values keep buckets at about the same size as the table grows.
    width = max(2, 1 + math.ceil(math.log(max(single.count(), 1) / 2_000, 128)))
    tables = math.ceil(math.log(misses) / math.log(1 - _SAME_VALUE ** (width - 1)))
    hashed = single.mapInArrow(_hash_rows(tables, width), "vec_id long, unit array<double>, keys array<long>")
    large = (hashed.select(F.explode(F.array_distinct("keys")).alias("key")).groupBy("key").count()
             .where(F.col("count") > TILE).select("key", F.ceil(F.col("count") / TILE).cast("int").alias("tiles")))
    placed = (hashed.select("vec_id", "unit", F.explode(F.array_distinct("keys")).alias("key"))
              .join(large, "key", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
              .withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles").cast("int"))
              # With x <= y, tiles (x, x) are compared within and (x, y) with each other.
              .withColumn("pair", F.explode(F.expr(
                  "transform(sequence(0, tiles - 1), t -> least(t, tile) * bigint(tiles) + greatest(t, tile))"))))
    found = materialize(placed.select("key", "pair", "tile", "vec_id", "unit").repartition("key", "pair")
                        .sortWithinPartitions("key", "pair", "vec_id")
                        .mapInArrow(_bucket_links(tables, width, cosine), "a long, n long, b long"))
    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.select("a", "b")).toDF("vec_id", "component")
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(counts, "vec_id", "left")
            .join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings at a cosine of 0.95 or more."""
    return link_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
