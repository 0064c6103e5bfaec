"""Gradient-boosted trees over many rows: one short Spark job per tree level, for all targets.

Features are cut into at most 255 bins once, so a row takes a byte per feature. The rows stay
in the executors as blocks of columns. A job sends the current trees out and brings back, per
node, feature and bin, how many rows there are and the sum of what is left to explain; the best
splits follow from these sums, whose size does not depend on the number of rows. Below the
root only the smaller child of each node is summed: the other one is what is left of the node.
The forecasts so far are stored with the blocks.

The first tree learns the labels themselves, every later one the loss gradient, at ``step``
of its size. Labels of the log loss are 0 and 1; the sum of its trees is half the log odds.
"""

from __future__ import annotations

import gc
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pandas as pd
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG, SQUARED = "log", "squared"
BINS = 255
#: Rows of a block; what is done with them stays in the processor's cache.
BLOCK = 1 << 15
#: Rounds between stored forecasts that later ones can be derived from.
ANCHOR = 20
#: A cut that no bin lies above: all rows go left.
NO_SPLIT = 255


def binned(columns: list[np.ndarray], edges: list[np.ndarray]) -> np.ndarray:
    """The bin of each value, by feature and row: the number of edges below it."""
    return np.stack([np.searchsorted(e, c) for c, e in zip(columns, edges)]).astype(np.uint8)


def places(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """The node of each row ``levels`` below the root, counted from the left.

    Every node's comparison is made for all rows and the right ones are picked by the turns
    taken above: operations on whole bytes are much faster than looking up each row's node.
    """
    place, turns = np.zeros(bins.shape[1], np.uint8), []
    for level in range(levels):
        first = (1 << level) - 1
        right = [(bins[feature[i]] > cut[i]).view(np.uint8) for i in range(first, 2 * first + 1)]
        for turn in reversed(turns):
            right = [a ^ ((a ^ b) & turn) for a, b in zip(right[::2], right[1::2])]
        turns.append(right[0])
        place = 2 * place + right[0]
    return place


def tree_sum(bins: np.ndarray, features: np.ndarray, cuts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of all trees for each row."""
    total = np.zeros(bins.shape[1])
    for feature, cut, value in zip(features, cuts, values):
        total += value.take(places(bins, feature, cut, len(value).bit_length() - 1))
    return total


@dataclass
class Trees:
    """Boosted trees as complete binary trees: the children of node i are 2i + 1 and 2i + 2.

    A row goes right where its bin of ``feature`` is above ``cut``. ``value`` has the leaves.
    """

    edges: list[np.ndarray]
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, model: BoostedTreesModel) -> Trees:
        """The trees of a fitted model."""
        edges, feature, cut, value = json.loads(model.getOrDefault(model.trees))
        return cls([np.array(e) for e in edges], np.array(feature), np.array(cut, np.uint8), np.array(value))

    def to_json(self) -> str:
        return json.dumps([[e.tolist() for e in self.edges], self.feature.tolist(), self.cut.tolist(),
                           self.value.tolist()])

    def sum(self, rows: np.ndarray) -> np.ndarray:
        """The sum of all trees for each row of features."""
        parts = [tree_sum(binned(list(part.T), self.edges), self.feature, self.cut, self.value)
                 for part in np.array_split(rows, max(1, len(rows) // BLOCK))]
        return np.concatenate(parts)


class BoostedTreesModel(Model, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the sum of its trees, or with the log loss the probability of label 1."""

    trees = Param(Params._dummy(), "trees", "edges, features, cuts and leaves as JSON", TypeConverters.toString)
    loss = Param(Params._dummy(), "loss", "what the trees were fitted to lessen", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, outputCol: str | None = None,
                 trees: str | None = None, loss: str | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees, log = Trees.of(self), self.getOrDefault(self.loss) == LOG

        @F.pandas_udf("double")
        def forecast(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            # Starting each tree costs as much as thousands of rows, so batches are scored together.
            for rows in joined(np.column_stack([c.to_numpy(dtype=float) for c in columns]) for columns in batches):
                total = trees.sum(rows)
                yield pd.Series(probability(total) if log else total)

        return dataset.withColumn(self.getOutputCol(), forecast(*self.getInputCols()))


def joined(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """The same rows in the same order, in batches of at least ``BLOCK`` rows but for the last."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= BLOCK:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def probability(total: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-2.0 * total))


@dataclass
class Block:
    """Some rows: their bins, and by target the labels and the forecasts so far."""

    bins: np.ndarray
    labels: np.ndarray
    sums: np.ndarray

    def after(self, grown: list[tuple]) -> Block:
        """The block with the forecasts of further trees added, one set per target."""
        more = np.stack([tree_sum(self.bins, *trees) for trees in grown])
        return replace(self, sums=(self.sums + more).astype(np.float32))

    def unexplained(self, target: int, loss: str, first: bool) -> np.ndarray:
        label, total = self.labels[target], self.sums[target]
        if loss == SQUARED:
            return label - total
        sign = 2 * label - 1
        return sign if first else 4 * sign / (1 + np.exp(2 * sign * total))


def node_sums(bins: np.ndarray, rest: np.ndarray, place: np.ndarray, nodes: int) -> np.ndarray:
    """Rows and sum of ``rest`` by node, feature and bin.

    Each row adds its rest and a number so large that all rests together stay below half of
    it, so one pass over the rows gives both.
    """
    rest = rest.astype(float)
    unit = 2.0 ** np.ceil(np.log2(4 * len(rest) * max(np.abs(rest).max(), 1e-30)))
    rest += unit
    start = place.astype(np.intp) * 256
    both = np.stack([np.bincount(start + b, rest, nodes * 256) for b in bins])
    rows = np.rint(both / unit)
    return np.stack([rows, both - rows * unit]).reshape(2, len(bins), nodes, 256)


def right_is_smaller(sums: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Whether fewer rows of each node go right than left."""
    rows = sums[0, feature, np.arange(len(feature))]
    return 2 * (rows * (np.arange(256) <= cut[:, None])).sum(axis=1) >= rows.sum(axis=1)


def smaller_child_sums(bins: np.ndarray, rest: np.ndarray, place: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The sums of one child of each node above: the right one where ``right`` is true."""
    counted = np.flatnonzero(np.stack([~right, right], axis=1).reshape(-1).take(place))
    if not len(counted):
        return np.zeros((2, len(bins), len(right), 256))
    return node_sums(bins.take(counted, axis=1), rest[counted], place[counted] >> 1, len(right))


def both_children(whole: np.ndarray, smaller: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The sums of all children, from those of the nodes above and of one child of each."""
    other = whole - smaller
    side = right[:, None]
    pairs = np.stack([np.where(side, other, smaller), np.where(side, smaller, other)], axis=3)
    return pairs.reshape(*whole.shape[:2], 2 * len(right), 256)


def best_splits(sums: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and cut of each node's best split, and the mean rest left and right of it."""
    nodes = np.arange(sums.shape[2])
    left = sums.cumsum(axis=3)
    whole = left[..., -1:]
    right = whole - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole[1] ** 2 / whole[0]
        gain[~((left[0] >= least) & (right[0] >= least))] = 0
        flat = gain.transpose(1, 0, 2).reshape(len(nodes), -1)
        best = flat.argmax(axis=1)
        # Rounding alone must not part rows that are all alike.
        split = flat[nodes, best] > 1e-9 * np.abs(whole[1, 0, :, 0])
        feature, cut = np.where(split, best // 256, 0), np.where(split, best % 256, NO_SPLIT)
        sides = np.stack([s[1, feature, nodes, cut] / s[0, feature, nodes, cut] for s in (left, right)], axis=1)
    return feature, cut, np.where(np.isfinite(sides), sides, 0.0) * np.stack([split | True, split], axis=1)


def _blocks(rows: DataFrame, features: list[str], labels: list[str], edges: list[np.ndarray], parts: int):
    def pack(batches: Iterable) -> Iterator:
        import pickle

        import pyarrow as pa

        def block(held: list) -> pa.RecordBatch:
            columns = [c.to_numpy() for c in pa.Table.from_batches(held).columns]
            known = np.stack(columns[len(features):]).astype(np.float32)
            made = Block(binned(columns[:len(features)], edges), known, np.zeros_like(known))
            return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(made, 5)], pa.binary())], names=["block"])

        held, size = [], 0
        for batch in batches:
            while batch.num_rows:
                held.append(batch.slice(0, BLOCK - size))
                batch = batch.slice(held[-1].num_rows)
                size += held[-1].num_rows
                if size == BLOCK:
                    yield block(held)
                    held, size = [], 0
        if size:
            yield block(held)

    def unpack(row) -> Block:
        import pickle

        return pickle.loads(row.block)

    numbers = rows.select(*[F.col(c).cast("double") for c in [*features, *labels]])
    return numbers.repartition(parts).mapInArrow(pack, "block binary").rdd.map(unpack)


def boost(rows: DataFrame, features: list[str], targets: dict[str, str], rounds: int = 200, step: float = 0.05,
          depth: int = 5, least: int = 20) -> list[Trees]:
    """Fit ``rounds`` trees to each target, a label column with its loss; at least ``least`` rows a leaf."""
    context = rows.sparkSession.sparkContext
    ranks = [i / BINS for i in range(1, BINS)]
    count, *quantiles = rows.agg(F.count(F.lit(1)), *[
        F.percentile_approx(F.col(c).cast("double"), ranks, 10_000) for c in features]).first()
    if not count:
        raise ValueError("there are no rows to learn from")
    edges = [np.unique(q) for q in quantiles]
    losses = list(targets.values())
    parts = min(context.defaultParallelism, -(-count // BLOCK))
    state = _blocks(rows, features, list(targets), edges, parts).persist(StorageLevel.MEMORY_AND_DISK)
    inner = (1 << depth) - 1
    trees = [Trees(edges, np.zeros((rounds, inner), np.int64), np.full((rounds, inner), NO_SPLIT, np.uint8),
                   np.zeros((rounds, inner + 1))) for _ in losses]
    anchor, done = state, []
    try:
        for at in range(rounds):
            if at:
                # Derived from the round before, and now and then from an anchor, so that no long chain builds up.
                start = at - ANCHOR if at % ANCHOR == 0 else at - 1
                source = anchor if at % ANCHOR == 0 else state
                grown = [(t.feature[start:at], t.cut[start:at], t.value[start:at]) for t in trees]
                done = [state] if state is not anchor else []
                state = source.map(lambda block, grown=grown: block.after(grown)).persist(StorageLevel.MEMORY_AND_DISK)
                if at % ANCHOR == 0:
                    done.append(anchor)
                    anchor = state
            known, smaller = [], []
            for level in range(depth):
                nodes = 1 << level
                growing = [(t.feature[at, :nodes - 1], t.cut[at, :nodes - 1]) for t in trees]
                found = sum(state.mapPartitions(_level_sums(growing, smaller, losses, level, at == 0)).collect())
                while done:
                    done.pop().unpersist()
                known = [both_children(*three) for three in zip(known, found, smaller)] if level else found
                smaller = []
                for tree, sums in zip(trees, known):
                    feature, cut, sides = best_splits(sums, least)
                    smaller.append(right_is_smaller(sums, feature, cut))
                    tree.feature[at, nodes - 1:2 * nodes - 1], tree.cut[at, nodes - 1:2 * nodes - 1] = feature, cut
                    if level == depth - 1:
                        tree.value[at] = sides.reshape(-1) * (step if at else 1.0)
    finally:
        for held in (state, anchor, *done):
            held.unpersist()
    return trees


@cache
def leave_modules_out_of_garbage_search() -> None:
    """Keep what a worker has loaded so far out of Python's search for garbage, once per process.

    That search follows every task, and over all modules it takes longer than a short one.
    Counting what is left out takes about as long, so it is only remembered that it was done.
    """
    gc.freeze()


def _level_sums(growing: list[tuple], smaller: list[np.ndarray], losses: list[str], level: int, first: bool):
    """The sums of one level over all blocks of a partition, for each target's growing tree.

    Below the root these are the sums of each node's smaller child.
    """
    def sums_of(block: Block, target: int) -> np.ndarray:
        rest = block.unexplained(target, losses[target], first)
        place = places(block.bins, *growing[target], level)
        return (smaller_child_sums(block.bins, rest, place, smaller[target]) if level
                else node_sums(block.bins, rest, place, 1))

    def run(blocks: Iterable[Block]) -> Iterator[np.ndarray]:
        leave_modules_out_of_garbage_search()
        total = None
        for block in blocks:
            sums = np.stack([sums_of(block, i) for i in range(len(losses))])
            total = sums if total is None else total + sums
        if total is not None:
            yield total

    return run
