"""Exact ranked search: the documents whose weighted terms match a query best.

A document is a sparse vector with one whole number per term, a query another, and
the score is their inner product. Each task puts its documents into ball trees, a
block at a time. A subtree keeps its centroid, its radius and how far its documents
reach above the centroid in each term. These bound every score in the subtree from
above, so a query looks into subtrees best-first and stops as soon as none can hold
a document for its result. Scores themselves are computed in whole numbers only.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plugcast.llm.tables import read_table, stored

#: Bytes of letters, digits and characters beyond ASCII stay, A-Z in lower case; others part terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Documents of one tree, and the halvings down to its leaves.
BLOCK, LEVELS = 16_384, 6
#: Documents that give a first lower bound of each query's last score.
FIRST_LOOK = 20_000
#: Queries and query terms that one pass over the documents serves.
QUERIES_PER_PASS, TERMS_PER_PASS = 1_000, 20_000
SKETCH = 16
SPARSE = "doc_id long, n long, terms binary, counts binary"
FOUND = "item_id long, doc_id long, score long"


def terms(text: str | None) -> list[bytes]:
    """All terms of a whole text in UTF-8, in their order."""
    return (text or "").encode("utf-8").translate(TERM_BYTES).split()


@dataclass
class Queries:
    """Queries of one pass: for each its item, term numbers, weights and lowest score of interest."""

    items: list[int]
    terms: list[np.ndarray]
    weights: list[np.ndarray]
    floors: np.ndarray
    size: int
    #: Documents with a term, and terms of all documents.
    documents: int
    total: int


class BallTree:
    """A complete binary tree over the documents of one block."""

    def __init__(self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray, size: int) -> None:
        """``row``, ``term`` and ``impact`` list the vectors' entries, row by row."""
        leaves = 1 << LEVELS
        sketch = np.zeros((len(ids), SKETCH))
        direction = np.random.default_rng(0).standard_normal((size, SKETCH))
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        for axis in range(SKETCH):
            sketch[row[starts], axis] = np.add.reduceat(impact * direction[term, axis], starts)
        groups = [np.arange(len(ids))]
        for _ in range(LEVELS):
            groups = [half for group in groups for half in self._halves(sketch, group)]
        sizes = np.array([len(g) for g in groups])
        leaf = np.empty(len(ids), dtype=np.int64)
        place = np.empty(len(ids), dtype=np.int64)
        for number, group in enumerate(groups):
            leaf[group] = number
            place[group] = np.arange(len(group))
        self.ids = [ids[g] for g in groups]

        # Postings of each leaf and term lie side by side.
        key = leaf[row] * size + term
        order = np.argsort(key, kind="stable")
        key, self._place, self._impact = key[order], place[row[order]], impact[order]
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        self._keys, self._starts, self._size = key[starts], np.append(starts, len(key)), size

        self._top = np.zeros((2 * leaves, size))
        self._centre = np.zeros((2 * leaves, size))
        self._radius = np.zeros(2 * leaves)
        top, centre = self._top[leaves:].reshape(-1), self._centre[leaves:].reshape(-1)
        top[self._keys] = np.maximum.reduceat(self._impact, starts)
        centre[self._keys] = np.add.reduceat(self._impact, starts) / sizes[self._keys // size]
        centre = self._centre[leaves:]
        apart = np.bincount(row, impact.astype(float) ** 2 - 2.0 * impact * centre[leaf[row], term], len(ids))
        apart = np.sqrt(np.maximum(apart + (centre ** 2).sum(axis=1)[leaf], 0.0))
        np.maximum.at(self._radius, leaves + leaf, apart)
        members = np.concatenate([np.zeros(leaves), sizes])
        for node in range(leaves - 1, 0, -1):
            below = [2 * node, 2 * node + 1]
            members[node] = members[below].sum()
            self._top[node] = self._top[below].max(axis=0)
            self._centre[node] = members[below] @ self._centre[below] / max(members[node], 1.0)
            away = np.sqrt(((self._centre[below] - self._centre[node]) ** 2).sum(axis=1))
            self._radius[node] = ((away + self._radius[below]) * (members[below] > 0)).max()

    @staticmethod
    def _halves(sketch: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``group`` parted between two documents that lie far apart."""
        if len(group) < 2:
            return group, group[:0]
        points = sketch[group]
        one = points[((points - points[0]) ** 2).sum(axis=1).argmax()]
        other = points[((points - one) ** 2).sum(axis=1).argmax()]
        order = np.argpartition(points @ (other - one), len(group) // 2)
        return group[order[:len(group) // 2]], group[order[len(group) // 2:]]

    def bounds(self, wanted: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """At least the highest score in each node, whatever the rounding."""
        reach = self._top[:, wanted] @ weights
        ball = self._centre[:, wanted] @ weights + math.sqrt(float((weights * weights).sum())) * self._radius
        return np.minimum(reach, ball) * (1 + 1e-9) + 1

    def scores(self, leaf: int, wanted: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The exact score of each document of a leaf."""
        keys = leaf * self._size + wanted
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        held = self._keys[at] == keys
        start, stop = self._starts[at[held]], self._starts[at[held] + 1]
        counts = stop - start
        entries = np.repeat(stop - np.cumsum(counts), counts) + np.arange(counts.sum())
        scores = np.zeros(len(self.ids[leaf]), dtype=np.int64)
        np.add.at(scores, self._place[entries], np.repeat(weights[held], counts) * self._impact[entries])
        return scores


class Best:
    """The ``most`` highest scores of each query so far; equal scores by document id."""

    def __init__(self, queries: Queries, most: int) -> None:
        self._most = most
        self.floors = np.maximum(queries.floors, 1).tolist()
        none = np.zeros(0, dtype=np.int64)
        self.found = [(none, none) for _ in queries.items]

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.floors[query]
        if good.any():
            ids = np.concatenate([self.found[query][0], ids[good]])
            scores = np.concatenate([self.found[query][1], scores[good]])
            first = np.lexsort((ids, -scores))[:self._most]
            self.found[query] = ids[first], scores[first]
            if len(first) == self._most:
                self.floors[query] = int(scores[first[-1]])


def search_tree(tree: BallTree, queries: Queries, best: Best) -> None:
    """Add to ``best`` all documents of ``tree`` that belong there."""
    leaves = 1 << LEVELS
    for query, (wanted, weights) in enumerate(zip(queries.terms, queries.weights)):
        bounds = tree.bounds(wanted, weights).tolist()
        ahead = [(-bounds[1], 1)]
        while ahead and -ahead[0][0] >= best.floors[query]:
            node = heapq.heappop(ahead)[1]
            if node >= leaves:
                best.add(query, tree.ids[node - leaves], tree.scores(node - leaves, wanted, weights))
                continue
            for below in (2 * node, 2 * node + 1):
                if bounds[below] >= best.floors[query]:
                    heapq.heappush(ahead, (-bounds[below], below))


def _sparse(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and the counts of those that ``numbers`` lists."""

    def run(batches: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                held = Counter(map(numbers.get, words))
                held.pop(None, None)
                lengths.append(len(words))
                found.append(np.fromiter(held.keys(), "<i4", len(held)).tobytes())
                counts.append(np.fromiter(held.values(), "<i4", len(held)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(found, pa.binary()), pa.array(counts, pa.binary())],
                names=["doc_id", "n", "terms", "counts"])

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(run, SPARSE)


def _holders(sparse: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term occurs."""

    def run(batches: Iterable) -> Iterator:
        import pyarrow as pa

        held = np.zeros(size, dtype=np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=size)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "n"])

    counts = sparse.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n"))
    holders = np.zeros(size, dtype=np.int64)
    for term, n in counts.collect():
        holders[term] = n
    return holders


def _best(sparse: DataFrame, queries: Queries, most: int) -> DataFrame:
    """At most ``most`` documents of each task for each query: item_id, doc_id, score."""

    def tree(rows: list) -> BallTree:
        ids, lengths, held, counts = zip(*rows)
        # As stated for the weight of a text's length, all in whole numbers.
        length = np.array([50 + 50 * n * queries.documents // queries.total for n in lengths], dtype=np.int64)
        row = np.repeat(np.arange(len(ids)), [len(h) // 4 for h in held])
        term = np.frombuffer(b"".join(held), "<i4").astype(np.int64)
        count = np.frombuffer(b"".join(counts), "<i4").astype(np.int64)
        impact = 1_000_000_000 * count // (1_000 * count + 20 * length[row])
        return BallTree(np.array(ids, dtype=np.int64), row, term, impact, queries.size)

    def run(batches: Iterable) -> Iterator:
        import pyarrow as pa

        best, rows = Best(queries, most), []
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if row[2]:
                    rows.append(row)
                if len(rows) == BLOCK:
                    search_tree(tree(rows), queries, best)
                    rows = []
        if rows:
            search_tree(tree(rows), queries, best)
        for item, (ids, scores) in zip(queries.items, best.found):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids),
                                              pa.array(scores)], names=["item_id", "doc_id", "score"])

    return sparse.mapInArrow(run, FOUND)


def _ranked(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("item_id", "rank", "doc_id", "score"))


def _search_pass(docs: DataFrame, items: list, most: int) -> DataFrame:
    """The result of the given items (item_id, terms)."""
    numbers = {t: i for i, t in enumerate(sorted({t for item in items for t in item.terms}))}
    sparse = stored(_sparse(docs, numbers), "search_terms")
    documents, total = sparse.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
                       for n in _holders(sparse, len(numbers)).tolist()], dtype=np.int64)
    wanted = [np.array([numbers[t] for t in item.terms], dtype=np.int64) for item in items]
    queries = Queries([i.item_id for i in items], wanted, [weight[w] for w in wanted],
                      np.zeros(len(items), dtype=np.int64), len(numbers), documents, total)
    if documents > 2 * FIRST_LOOK:
        # The last score within some documents is a lower bound of the last one within all.
        some = sparse.where(F.pmod(F.xxhash64("doc_id"), F.lit(documents // FIRST_LOOK)) == 0)
        last = dict(_ranked(_best(some, queries, most), most).where(F.col("rank") == most)
                    .select("item_id", "score").collect())
        queries.floors = np.array([last.get(i, 0) for i in queries.items], dtype=np.int64)
    return _ranked(_best(sparse, queries, most), most)


def search(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` best documents of each item: item_id, rank (from 1), doc_id, score.

    ``docs``: doc_id, text; ``items``: item_id, text. A null text has no terms, and an
    item without any gets no rows. Rows of ``items`` with one item_id are one item.
    Rows without an id are left out; documents that repeat an id are ranked each.
    Equal scores follow the ascending doc_id. Items beyond the limits of one pass
    lead to further passes over the documents.
    """

    def split(batches: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found = [sorted(set(terms(t.as_py()))) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()),
                                              pa.array(found, pa.list_(pa.binary()))], names=["item_id", "terms"])

    asked = (items.where("item_id IS NOT NULL").select("item_id", "text")
             .mapInArrow(split, "item_id long, terms array<binary>").groupBy("item_id")
             .agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where("size(terms) > 0"))
    asked = stored(asked, "search_items")
    count, total = asked.agg(F.count("*"), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    passes = max(1, math.ceil(count / QUERIES_PER_PASS), math.ceil(total / TERMS_PER_PASS))
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).orderBy("item_id").collect()
        if part:
            result = result.unionByName(_search_pass(docs, part, most))
    return result


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest to each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
