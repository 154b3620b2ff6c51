"""The tree of shared beginnings of conversations, with the tokens that sharing them saves.

Conversations that are alike turn by turn collapse into one weighted sequence first, with
the list of conversations that end there. Only the sequences are then cut into their
beginnings, and every number of the tree is a sum over these weighted beginnings.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievekit.session import materialize

BEGINNINGS = "conv_id long, depth long, node binary, size long, up_to long, is_end boolean"
# Conversation ids that one row of an end list holds at most.
LIST_IDS = 50_000


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each beginning of each conversation, from its turns in order.

    A beginning is named by a digest that runs on from turn to turn. The row of the longest
    one, the conversation's end, comes last.
    """
    names = [field.split()[0] for field in BEGINNINGS.split(", ")]
    current, depth, total, digest, last, rows = None, 0, 0, b"", None, []
    for batch in batches:
        for conv, turn, size in zip(*(batch[c].to_pylist() for c in ("conv_id", "digest", "size"))):
            if conv != current or last is None:
                if last:
                    rows.append((*last, True))
                current, depth, total, digest = conv, 0, 0, b""
                last = (conv, 0, digest, 0, 0)
            if turn is not None:
                rows.append((*last, False))
                depth, total, digest = depth + 1, total + size, sha256(digest + turn).digest()[:20]
                last = (conv, depth, digest, size, total)
        yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))) if rows else {n: [] for n in names}, _ARROW)
        rows = []
    if last:
        yield pa.RecordBatch.from_pydict(dict(zip(names, ([value] for value in (*last, True)))), _ARROW)


_ARROW = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("size", pa.int64()),
                    ("up_to", pa.int64()), ("is_end", pa.bool_())])


def conversation_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, depth, node, size, up_to, is_end``: every beginning of every conversation.

    ``size`` is the characters of its last turn's text, ``up_to`` those of all its texts.
    """
    said = lambda name: F.coalesce(F.col(name), F.lit(""))
    # Only a digest of each turn travels; the role's length keeps role and text apart.
    digest = F.unhex(F.sha2(F.concat(F.length(said("role")).cast("string"), F.lit(":"), said("role"), said("text")).cast("binary"), 256))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), digest.alias("digest"), F.length(said("text")).cast("long").alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("binary").alias("digest"),
            F.lit(0).cast("long").alias("size")))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest").mapInArrow(_beginnings, BEGINNINGS)


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, ids = batch["node"].to_pylist(), batch["conv_id"].to_pylist()
        first = 0
        lists: dict[str, list] = {"node": [], "first_id": [], "ids": []}
        for i in range(1, len(ids) + 1):
            if i == len(ids) or nodes[i] != nodes[first] or i - first == LIST_IDS:
                for name, value in zip(lists, (nodes[first], ids[first], ids[first:i])):
                    lists[name].append(value)
                first = i
        yield pa.RecordBatch.from_pydict(lists, pa.schema([("node", pa.binary()), ("first_id", pa.int64()), ("ids", pa.list_(pa.int64()))]))


def end_lists(beginnings: DataFrame) -> DataFrame:
    """``node, first_id, ids``: the conversations that end at each node, ascending.

    A long list is spread over rows of at most 50,000 ids, in order of ``first_id``; sorting by
    node and id together also spreads it over tasks.
    """
    ends = beginnings.where("is_end").select("node", "conv_id")
    return (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_id_lists, "node binary, first_id long, ids array<long>"))


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    current, running = None, None
    for batch in batches:
        done: list[tuple[bytes, str]] = []
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"]):
            text = ",".join(map(str, ids.as_py())).encode()
            if running is not None and node == current:
                running.update(b"," + text)
                continue
            if running is not None:
                done.append((current, running.hexdigest()))
            current, running = node, sha256(text)
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], schema.types[k]) for k in (0, 1)], schema=schema)
    if running is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([running.hexdigest()])], schema=schema)


def end_list_digests(lists: DataFrame) -> DataFrame:
    """``node, ends_sha256``: digest of each node's ids in decimal, joined by commas.

    The lists are read one row at a time, so a node where very many conversations end needs no
    more memory than others.
    """
    return (lists.repartition("node").sortWithinPartitions("node", "first_id")
            .mapInArrow(_list_digests, "node binary, ends_sha256 string"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one (the root) included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken in
    order of ``turn``, null first; equal numbers (repeated rows too, which stay separate turns)
    come in a fixed order of their own. A null role or text is the empty text; turns without
    ``conv_id`` are ignored. ``conversations`` may name further ``conv_id`` without turns, which
    belong to the root only. Without conversations the result is empty.

    Columns: ``conv_id``, the smallest conversation with this beginning, which together with
    ``depth`` names it; ``depth`` in turns; ``parent_conv_id``, the parent's ``conv_id`` (root: null);
    ``n_convs``, conversations with this beginning; ``n_children``; ``n_leaves``, childless nodes in the
    subtree (itself included, as below); ``saved_tokens``, characters of last texts in the subtree that
    need not be processed again when each beginning is processed once; ``ends_sha256``, digest
    of the conversations that end here.
    """
    beginnings = materialize(conversation_beginnings(turns, conversations))
    # Equal conversations become one sequence, kept as the beginnings of its smallest conversation.
    sequences = beginnings.where("is_end").groupBy("node").agg(
        F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("turns"), F.first("up_to").alias("total"))
    inner = beginnings.where("not is_end").select("node").distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("conv_id", F.lit(1).alias("is_leaf"))
    sequences = materialize(sequences.drop("node").join(leaves, "conv_id", "left").fillna(0, ["is_leaf"]))
    paths = beginnings.join(sequences, "conv_id").withColumn("before", F.col("up_to") - F.col("size"))
    nodes = materialize(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("before").alias("before"),
        F.sum("weight").alias("n_convs"), F.sum("is_leaf").alias("n_leaves"),
        F.sum(F.col("weight") * (F.col("total") - F.col("before"))).alias("all_size")))
    # Each node belongs to the sequence of its smallest conversation. A sequence owns the end of
    # its path, from ``own_from`` on, so every node is counted once in all subtrees above it.
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("own_from"), F.min("before").alias("own_before"))
    shares = (paths.join(owned, "conv_id", "left").groupBy("node").agg(
        F.sum(F.col("total") - F.greatest("before", F.coalesce("own_before", "total"))).alias("distinct_size"),
        F.count_if((F.col("own_from") <= F.col("depth") + 1) & (F.col("depth") < F.col("turns"))).alias("n_children")))
    # Below its first own node, a sequence also owns the parent; that first one's is looked up.
    tops = (paths.select("conv_id", "depth", "node").join(owned.select("conv_id", "own_from"), "conv_id")
            .where("depth = own_from - 1").select("conv_id", "node")
            .join(nodes.select("node", F.col("conv_id").alias("top_parent")), "node").select("conv_id", "top_parent"))
    owners = owned.select("conv_id", "own_from").join(tops, "conv_id", "left")
    ends = end_list_digests(end_lists(beginnings))
    return (nodes.join(shares, "node").join(ends, "node", "left").join(owners, "conv_id").select(
        "conv_id", "depth", F.when(F.col("depth") > F.col("own_from"), F.col("conv_id")).otherwise(F.col("top_parent")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", (F.col("all_size") - F.col("distinct_size")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256")))
