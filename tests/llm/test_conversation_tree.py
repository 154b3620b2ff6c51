"""The tree of shared beginnings against one built in plain Python."""

import random
from collections import defaultdict
from hashlib import sha256

from sievekit.llm import conversation_tree as tree


def _tree(conversations):
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        ends[turns].append(conv)
        for k in range(len(turns) + 1):
            members[turns[:k]].append(conv)
            if k:
                children[turns[:k - 1]].add(turns[:k])
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                     sum(not children[n] for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                     sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(rows)


def test_tree_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr(tree, "LIST_IDS", 7)
    draw = random.Random(2)
    # Made-up chat turns: few texts, so that many conversations begin alike, and one very common conversation.
    said = [("user", "hi"), ("assistant", "hello"), ("user", ""), (None, "hi"), ("user", None), ("userh", "i"), ("user", "é" * 40)]
    conversations = {conv: [draw.choice(said) for _ in range(draw.randint(1, 5))] for conv in range(-40, 200)}
    conversations |= {conv: [said[0], said[1]] for conv in range(300, 400)}
    rows = [(conv, None if k == 0 else k, role, text, "x") for conv, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "hi", "x")], "conv_id long, turn int, role string, text string, node string")
    silent = spark.createDataFrame([(500,), (501,), (3,), (None,)], "conv_id long")
    plain = {conv: tuple((role or "", text or "") for role, text in turns) for conv, turns in conversations.items()}
    got = tree.conversation_tree(turns.repartition(5), silent)
    assert sorted(map(tuple, got.collect())) == _tree(plain | {500: (), 501: ()})


def test_repeated_rows_are_turns_and_no_rows_give_no_tree(spark):
    turns = spark.createDataFrame([(1, 1, "user", "again")] * 2, "conv_id long, turn int, role string, text string")
    assert sorted((r.depth, r.n_convs) for r in tree.conversation_tree(turns).collect()) == [(0, 1), (1, 1), (2, 1)]
    assert tree.conversation_tree(turns.limit(0)).count() == 0
