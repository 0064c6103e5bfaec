"""Ranked search returns exactly what scoring every document returns."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from plugcast.llm import ranked_search as rs

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def split(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, most):
    counted = [(i, Counter(split(t))) for i, t in docs if i is not None]
    n = sum(bool(c) for _, c in counted)
    total = sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(split(text))
    rows = []
    for item, terms in asked.items():
        found = []
        for doc, counts in counted:
            score = 0
            for t in terms & counts.keys():
                m = 50 + 50 * counts.total() * n // total
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                score += weight * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
            if score and item is not None:
                found.append((-score, doc))
        rows += [(item, r, d, -s) for r, (s, d) in enumerate(sorted(found)[:most], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block, first_look, per_pass", [(16_384, 20_000, 1_000), (100, 40, 3)])
def test_random_documents(spark, monkeypatch, block, first_look, per_pass):
    """Made-up texts with nulls, copies, repeated ids, a very long text and clashing columns."""
    monkeypatch.setattr(rs, "BLOCK", block)
    monkeypatch.setattr(rs, "FIRST_LOOK", first_look)
    monkeypatch.setattr(rs, "QUERIES_PER_PASS", per_pass)
    draw = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["É", "été", "A", "a", "x_y", "日本", "9"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: draw.choice([" ", ", ", "\n"]).join(draw.choices(words, weights, k=n))
    docs = [(i, text(draw.choice([0, 1, 5, 30, 80]))) for i in range(600)]
    docs += [(1000 + i, docs[7][1]) for i in range(80)]
    docs += [(5, None), (None, "w1 w2"), (2000, "w3 " * 30_000 + "w50"), (7, docs[7][1]), (2001, "-- !")]
    items = [(i, text(8)) for i in range(10)] + [(10, None), (11, "unseen"), (None, "w1"), (0, "w9")]
    table = spark.createDataFrame([(*d, 0, None) for d in docs], "doc_id long, text string, n int, terms binary")
    found = rs.search(table.repartition(3), spark.createDataFrame(items, "item_id int, text string"), 15)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items, 15)


def test_bounds_hold_and_prune():
    draw = np.random.default_rng(3)
    row = np.repeat(np.arange(4_000), 12)
    # Twelve different terms a document, of one half of the terms or the other.
    term = (draw.random((4_000, 40)).argsort(axis=1)[:, :12] + 40 * (np.arange(4_000) % 2)[:, None]).ravel()
    impact = draw.integers(1, 900_000, len(row))
    tree = rs.BallTree(np.arange(4_000), row, term, impact, 80)
    wanted, weights = np.array([1, 5, 9]), np.array([9_000, 20, 700])
    bounds = tree.bounds(wanted, weights)
    highest = [tree.scores(i, wanted, weights).max() for i in range(1 << rs.LEVELS)]
    assert (bounds[1 << rs.LEVELS:] >= highest).all() and bounds[1] >= max(highest)
    assert (bounds[1 << rs.LEVELS:] < max(highest) / 2).sum() > 10


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rs.search(docs, items).count() == 0
    assert rs.search(items.toDF("doc_id", "text"), items.where("false")).count() == 0


def test_benchmark_items(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs, items = ([tuple(r)[:2] for r in spark.read.parquet(f"{folder}/{t}.parquet").collect()]
                   for t in ("documents", "benchmark"))
    found = rs.benchmark_neighbours(spark, folder).collect()
    assert sorted(map(tuple, found)) == brute_force(docs, items, 50)
