"""The trie of conversation beginnings against plain counting, on made-up conversations."""

import hashlib
import random

import numpy as np

from shopstream.llm import prefix_trie
from shopstream.llm.prefix_trie import WIDTH, ZFastTrie, fattest, prefix

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def plain_nodes(conversations):
    """The same figures from a dictionary with every prefix; conversations are tuples of (role, text)."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    out = []
    for node, convs in members.items():
        inside = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in inside if n}
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(n) == len(node) + 1 for n in inside), sum(n not in parents for n in inside),
                    sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in inside if n),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def found(nodes):
    return sorted(map(tuple, nodes.select(COLUMNS).collect()), key=str)


def drawn(draw, n, longest=9):
    words = [("user", "a"), ("user", "é"), ("bot", "a"), ("", "")]
    out = {conv: tuple(draw.choices(words, (6, 1, 1, 1), k=draw.randrange(longest))) for conv in range(n)}
    return out | {n + i: out[0] for i in range(20)}


def test_fattest():
    for low in range(40):
        for high in range(low + 1, 41):
            assert fattest(low, high) == max(range(low + 1, high + 1), key=lambda k: k & -k)


def test_search_finds_where_a_path_leaves():
    draw = random.Random(13)
    for _ in range(60):
        trie, known = ZFastTrie(), set()
        for conv in range(40):
            turns = draw.choices("ab", (5, 1), k=draw.randrange(70))
            path = b"".join(hashlib.md5("".join(turns[:i + 1]).encode()).digest() for i in range(len(turns)))
            node = trie.exit_node(path, len(turns))
            common = max((d for d in range(len(turns) + 1) if not d or prefix(path, d) in known), default=0)
            # The path follows the node at least to its first turn, and no other node further.
            assert node.start <= max(common, 0) <= max(node.end, 0)
            trie.insert(conv, path, np.ones(len(turns), np.int64))
            known |= {prefix(path, d) for d in range(1, len(turns) + 1)}
            assert all(trie.by_handle[n.handle] is n for n in trie.by_handle.values())
        assert {row["prefix"] for row in trie.expand().to_pylist()} == known | {b""}
    assert WIDTH == 16


def test_equals_plain_counting(spark, monkeypatch):
    draw = random.Random(14)
    conversations = drawn(draw, 150)
    rows = [(conv, turn, *t, "x") for conv, turns in conversations.items() for turn, t in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, prefix string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    expected = plain_nodes(conversations)
    assert found(prefix_trie.prefix_nodes(turns, ids)) == expected
    # Small tries, small pieces, and all parents joined by a shuffle: the same nodes.
    monkeypatch.setattr(prefix_trie, "HOT_SHARE", 1.0)
    assert found(prefix_trie.prefix_nodes(turns, ids, turns_held=5, ids_in_chunk=3)) == expected


def test_odd_rows(spark):
    # A null turn comes first, null roles and texts are empty, and turns without a conversation count for none.
    rows = [(1, 0, "user", "b"), (1, None, None, None), (2, 1, "user", "b"), (2, 0, "", ""), (None, 0, "user", "b"),
            (3, 0, "", "x" * 300_000), (4, 0, "", "x" * 300_000), (5, 0, "u", "twice"), (5, 0, "u", "twice")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    first, long = ("", ""), ("", "x" * 300_000)
    assert found(prefix_trie.prefix_nodes(turns)) == plain_nodes(
        {1: (first, ("user", "b")), 2: (first, ("user", "b")), 3: (long,), 4: (long,), 5: (("u", "twice"),) * 2})
    assert found(prefix_trie.prefix_nodes(turns.limit(0))) == []
    assert found(prefix_trie.prefix_nodes(turns.limit(0), turns.select("conv_id").where("conv_id = 1").distinct())) == \
        plain_nodes({1: ()})


def test_one_very_long_conversation(spark):
    turns = spark.range(30_000).selectExpr("7 AS conv_id", "id AS turn", "'user' AS role", "'ab' AS text")
    nodes = prefix_trie.prefix_nodes(turns.union(turns.where("turn < 20000").selectExpr("8", "turn", "role", "text")))
    top = nodes.where("depth = 0").first()
    assert nodes.count() == 30_001 and (top.n_convs, top.n_leaves, top.saved_bytes) == (2, 1, 40_000)
