"""The prefix trie equals one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from plugcast.llm import prefix_trie as trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
           "ends_sha256"]


def brute_force(paths):
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    ends = {n: ",".join(str(c) for c in sorted(m) if len(paths[c]) == len(n)) for n, m in members.items()}
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]),
                   leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest())
                  for n, m in members.items())


def compare(spark, paths, monkeypatch, per_shard):
    monkeypatch.setattr(trie, "TURNS_PER_SHARD", per_shard)
    monkeypatch.setattr(trie, "LISTED", 3)
    turns = [(c, i, *t, "x", -1) for c, p in paths.items() for i, t in enumerate(p)]
    random.Random(1).shuffle(turns)
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, key string, depth int")
    listed = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    found = trie.prefix_trie(table, listed)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == brute_force(paths)


@pytest.mark.parametrize("per_shard", [7, 60, 10_000])
def test_random_conversations(spark, monkeypatch, per_shard):
    """Made-up turns from few choices, so that beginnings repeat; many copies of one conversation."""
    draw = random.Random(per_shard)
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["", "é", "hello"]))
    paths = {c: tuple(turn() for _ in range(draw.choice([0, 1, 2, 3, 5]))) for c in range(150)}
    paths |= {c: (("user", "hello"), ("user", "é")) for c in range(150, 260)}
    paths[999] = tuple(turn() for _ in range(100))
    paths[998] = paths[999][:70] + (("user", "other"),)
    compare(spark, paths, monkeypatch, per_shard)


@pytest.mark.parametrize("paths", [{4: (), 2: ()}, {4: ()}, {1: (("a", "b"),), 2: (("a", "b"),)}])
def test_smallest_tries(spark, monkeypatch, paths):
    compare(spark, paths, monkeypatch, 1)


def test_odd_rows(spark):
    """Nulls in any column, repeated rows, an empty table."""
    schema = "conv_id int, turn int, role string, text string"
    rows = [(1, None, None, "b"), (1, 0, "user", None), (1, 0, "user", None), (None, 0, "user", "x"),
            (2, 5, "", "b"), (2, 7, "user", "")]
    found = trie.prefix_trie(spark.createDataFrame(rows, schema)).collect()
    first, empty = ("", "b"), ("user", "")
    assert sorted(map(tuple, found)) == brute_force({1: (first, empty, empty), 2: (first, empty)})
    assert trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0
