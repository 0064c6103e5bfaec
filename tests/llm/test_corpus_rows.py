"""Row-level guarantees of the corpus operators on small tables with odd rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from plugcast.llm import exact_dedup, mixing, near_copies, neighbours, sharding
from plugcast.llm.shingles import WordHasher, shingles

SCHEMA = "doc_id long, text string, source string, digest string, row int, keep_id long"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: nulls, blanks, copies, repeated ids and columns named like internal ones."""
    base = " ".join(f"word{i}" for i in range(120))
    near = base.replace("word60", "changed")
    texts = ["one two", "one  two\n", "onetwo", None, "", " \t", base, near, base + " end", "solo",
             "x" * 50_000, "one two", near, None]
    ids = [5, 4, 3, 9, 8, 7, 20, 21, 22, 30, 31, 5, 23, None]
    rows = [(i, t, None if k % 4 == 0 else "hot", "d", k, -1) for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


def test_copies_match_brute_force(docs):
    rows = docs.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", r.text or "").encode()).hexdigest()].append(r)
    first = {k: min(v, key=lambda r: (-len(r.text or ""), r.doc_id is None, r.doc_id or 0)).doc_id
             for k, v in groups.items()}
    found = exact_dedup.mark_copies(docs, runs=9, fan_in=2).collect()
    assert Counter((r.doc_id, r.digest.hex(), r.keep_id, r.group_size) for r in found) == Counter(
        (r.doc_id, k, first[k], len(v)) for k, v in groups.items() for r in v)
    assert Counter(r.digest.hex() for r in found if r.kept) == Counter(groups.keys())


def test_dropping_copies_keeps_columns_and_one_row_each(spark, docs):
    kept = exact_dedup.drop_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["20", "21", "22", "30", "31", "4", "7"]


def test_shards_grow_only_into_the_new_one(spark, docs):
    many = spark.range(3000).selectExpr("id as doc_id", "cast(id as string) as text")
    for table in (docs, many):
        rows = sharding.assign_shards(table, sharding.tree(16), sharding.tree(17), table.count()).collect()
        assert all(r.grown_shard in (r.shard, 16) for r in rows)
        slots = defaultdict(list)
        for r in rows:
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 16 and max(map(len, slots.values())) < 2 * 3000 / 16


def test_weight_changes_stay_in_their_subtree(spark):
    before = sharding.tree(16)
    after = [sharding.Shard(s.number, s.region, s.rack, 2.0 if s.number == 1 else 1.0) for s in before]
    rows = sharding.assign_shards(spark.range(4000).selectExpr("id as doc_id", "'' as text"),
                                  before, after, 4000).collect()
    # Whoever changes region goes into the one that gained weight.
    assert all(r.grown_shard // 4 == 0 for r in rows if r.shard // 4 != r.grown_shard // 4)
    assert any(r.shard != r.grown_shard for r in rows)


@pytest.mark.parametrize("weights", [
    {"a": 0.61, "b": 0.3, "c": 0.09}, {"a": 1.0, "b": 1.0, "c": 1.0}, {"a": 0.7, "b": 0.29999, "c": 0.00001}])
def test_mixture_stays_within_one_block(weights):
    blocks, seen = 60_000, Counter()
    exact = {s: Fraction(w) for s, w in weights.items()}
    total = sum(exact.values())
    shares = {s: w / total for s, w in exact.items()}
    for name, _, slot in mixing.fair_schedule([(s, w, blocks) for s, w in weights.items()]):
        seen[name] += 1
        assert all(abs(seen[s] - (slot + 1) * share) < 1 for s, share in shares.items())
        if seen[name] == blocks:
            break


def test_small_sources_run_above_their_share(spark, tmp_path):
    spark.range(8000).selectExpr("id as doc_id", "if(id % 10 = 0, 'small', 'large') as source").write.parquet(
        f"{tmp_path}/documents.parquet")
    rows = mixing.mixed_sources(spark, str(tmp_path)).orderBy("place").collect()
    weight = 0.1 ** mixing.FLATTENED / (0.1 ** mixing.FLATTENED + 0.9 ** mixing.FLATTENED)
    seen = sum(r.source == "small" for r in rows[:3200])
    assert len(rows) == 8000 and abs(seen - 3200 * weight) <= mixing.BLOCK_ROWS


def test_mixture_takes_any_number_of_sources(spark):
    many = spark.range(5000).selectExpr("id as doc_id", "cast(id % 2500 as string) as source")
    assert mixing.mix(many).select("place").distinct().count() == 5000


def test_mixture_holds_every_row_once(spark, docs):
    rows = mixing.mix(docs, {"hot": 3.0}, block_rows=2).collect()
    assert sorted(r.row.row for r in rows) == list(range(14))
    assert len({r.place for r in rows}) == 14
    ordered = mixing.in_mixed_order(spark, docs, "")
    assert ordered.columns == docs.columns and ordered.count() == 14


def test_near_copies_match_brute_force(docs):
    hasher, rows = WordHasher(), [r for r in docs.collect() if r.doc_id is not None]
    sets = {(r.doc_id, r.text): set(shingles(hasher.words(r.text or ""), 5).tolist()) for r in rows}
    links = Counter()
    for a, x in sets.items():
        for b, y in sets.items():
            if a != b and x and y and len(x & y) >= 0.8 * len(x | y):
                links[a[0]] += 1
    found = {(r.doc_id, r.class_id, r.n_links) for r in near_copies.link_texts(docs).collect()
             if r.doc_id is not None}
    assert {(i, n) for i, _, n in found} == {(r.doc_id, links[r.doc_id]) for r in rows}
    assert {i: c for i, c, _ in found if c == 20} == {20: 20, 21: 20, 22: 20, 23: 20}


def test_near_copies_without_an_id_are_linked(spark):
    words = [f"w{i}" for i in range(150)]
    texts = [" ".join([*words[:n], "new", *words[n + 1:]]) for n in (20, 60, 100)]
    docs = spark.createDataFrame([(None, texts[0]), (7, texts[1]), (None, texts[2])], "doc_id long, text string")
    found = near_copies.link_texts(docs).collect()
    assert [(r.class_id, r.n_links) for r in found] == [(7, 2)] * 3
    assert [r.doc_id for r in found if r.kept] == [7]
    assert [r.doc_id for r in near_copies.drop_near_copies(spark, docs, "").collect()] == [7]


def test_large_group_of_near_copies_is_one_class(spark):
    words = [f"w{i}" for i in range(150)]
    rows = [(n, " ".join(words[:n % 140] + [f"new{n}"] + words[n % 140 + 1:])) for n in range(600)]
    found = near_copies.link_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0} and sum(r.kept for r in found) == 1


def test_neighbours_match_brute_force_on_odd_vectors(spark):
    vectors = [[float(i % 7), float(i % 5), 1.0] for i in range(60)]
    vectors += [None, [0.0] * 3, [1.0, None, 2.0], [float("nan"), 1.0, 1.0], [1.0, 2.0]]
    rows = list(enumerate(vectors))
    found = neighbours.nearest_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), every=20, count=4).collect()
    for query in (0, 20, 40):
        apart = sorted((sum((a - b) ** 2 for a, b in zip(v, vectors[query])) ** 0.5, i)
                       for i, v in rows[:60] if i != query)
        assert [(r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank)
                if r.query_id == query] == apart[:4]
    assert {r.query_id for r in found} == {0, 20, 40}


def test_scattered_vectors_find_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 16)
    draw = np.random.default_rng(5)
    # Made-up vectors: 6 scattered ones, then 12 tight clusters of 60.
    table = np.concatenate([draw.normal(size=(6, 64)),
                            np.repeat(draw.normal(size=(12, 64)), 60, 0) + draw.normal(size=(720, 64)) * 0.02])
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    graph = neighbours.build_graph(neighbours.vector_nodes(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")))
    assert [len(r.near) for r in graph.collect()] == [neighbours.DEGREE] * len(rows)


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    assert exact_dedup.mark_copies(none).isEmpty()
    assert near_copies.link_texts(none).isEmpty()
    assert mixing.mix(none).isEmpty()
    assert sharding.assign_shards(none, sharding.tree(4), sharding.tree(5), 0).isEmpty()
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_vectors(empty).isEmpty()
