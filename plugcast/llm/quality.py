"""Text quality by attention-based multiple-instance learning over passages.

A document is a bag of passages. Each passage is encoded from how kinds of
characters follow one another in it; a gated attention network learns from
document labels which passages matter, and the weighted mean of their encodings
gives the score.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.llm.labelled import fold, training_sample
from plugcast.llm.tables import read_table

#: Labelled documents of each class that the network is fitted on, at most.
SAMPLE = 2_000
PASSAGE_BYTES = 600
HIDDEN, ATTENTION = 32, 16
THRESHOLD = 0.3
KINDS = 16
#: Distances at which repeated words make a passage equal to itself.
LAGS = range(3, 15)
WIDTH = KINDS * KINDS + len(LAGS)
#: Passages encoded at a time; bounds the memory of a very long text.
BLOCK = 512


@functools.cache
def _kinds() -> np.ndarray:
    """The kind of each byte: letters by case, digits, blanks, marks by their use."""
    kind = np.full(256, 15, dtype=np.int64)
    kind[ord("a"):ord("z") + 1], kind[ord("A"):ord("Z") + 1], kind[128:] = 0, 1, 2
    kind[ord("0"):ord("9") + 1] = 3
    for k, marks in enumerate([b" ", b"\n\r", b".", b",;:", b"!?", b"|\t", b"%&#$*@", b"\"'", b"()[]{}<>",
                               b"-_/\\=+"], start=4):
        kind[list(marks)] = k
    return kind


def passages(text: str) -> np.ndarray:
    """One row per passage: the share of each pair of neighbouring kinds, square-rooted,
    and how often a byte returns after each of a few distances.

    A text without characters is one passage of zeros.
    """
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    if len(raw) < 2:
        return np.zeros((1, WIDTH), dtype=np.float32)
    parts = []
    for at in range(0, len(raw) - 1, PASSAGE_BYTES * BLOCK):
        kind = _kinds()[raw[at:at + PASSAGE_BYTES * BLOCK + 1]]
        pair = kind[:-1] * KINDS + kind[1:]
        row = np.arange(len(pair)) // PASSAGE_BYTES
        count = np.bincount(row * KINDS * KINDS + pair, minlength=(row[-1] + 1) * KINDS * KINDS)
        count = count.reshape(-1, KINDS * KINDS).astype(np.float32)
        size = count.sum(axis=1, keepdims=True)
        own, starts = raw[at:at + PASSAGE_BYTES * BLOCK + 1], np.arange(len(count)) * PASSAGE_BYTES
        again = np.zeros((len(LAGS), len(own)), dtype=np.uint8)
        for i, lag in enumerate(LAGS):
            again[i, lag:] = own[lag:] == own[:-lag]
        again = np.add.reduceat(again, starts, axis=1, dtype=np.int32).T
        parts.append(np.hstack([np.sqrt(count / size), again / size]).astype(np.float32))
    return np.concatenate(parts)


@dataclass
class QualityModel:
    """Encoder, attention and output weights, and a shift to the labels' true balance."""

    encode: np.ndarray
    value: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    output: np.ndarray
    shift: float = 0.0

    def logits(self, x: np.ndarray, starts: np.ndarray) -> tuple:
        """The logit of each bag of passages, with what the gradients need."""
        h = np.tanh(x @ self.encode[:-1] + self.encode[-1])
        v, g = np.tanh(h @ self.value), 1 / (1 + np.exp(-(h @ self.gate)))
        a = np.exp(np.clip((v * g) @ self.attend, -20, 20))
        sizes = np.diff([*starts, len(x)])
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(h * a[:, None], starts)
        return z @ self.output[:-1] + self.output[-1], h, v, g, a, z, sizes

    def score(self, text: str | None) -> float:
        """The probability that a text is good."""
        logit = self.logits(passages(text or ""), np.array([0]))[0][0] + self.shift
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def fit_bags(x: np.ndarray, starts: np.ndarray, y: np.ndarray, steps: int = 300,
             rate: float = 0.01, decay: float = 1e-4) -> QualityModel:
    """Adam on the mean log loss of whole bags."""
    draw = np.random.default_rng(7)
    shapes = [(x.shape[1] + 1, HIDDEN), (HIDDEN, ATTENTION), (HIDDEN, ATTENTION), (ATTENTION,), (HIDDEN + 1,)]
    weights = [draw.normal(0, 1 / np.sqrt(s[0]), s).astype(np.float32) for s in shapes]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    balance = np.where(y > 0, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / len(y)
    for step in range(1, steps + 1):
        m = QualityModel(*weights)
        logit, h, v, g, a, z, sizes = m.logits(x, starts)
        d = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) * balance).astype(np.float32)
        dz = np.repeat(d[:, None] * m.output[:-1], sizes, axis=0)
        da = (dz * h).sum(axis=1)
        ds = a * (da - np.repeat(np.add.reduceat(a * da, starts), sizes))
        dv = ds[:, None] * m.attend * g * (1 - v ** 2)
        dg = ds[:, None] * m.attend * v * g * (1 - g)
        dh = (dz * a[:, None] + dv @ m.value.T + dg @ m.gate.T) * (1 - h ** 2)
        grads = [np.vstack([x.T @ dh, dh.sum(axis=0)]), h.T @ dv, h.T @ dg, (v * g).T @ ds,
                 np.append(z.T @ d, d.sum())]
        for i, grad in enumerate(grads):
            grad = grad + decay * weights[i]
            first[i] = 0.9 * first[i] + 0.1 * grad
            second[i] = 0.999 * second[i] + 0.001 * grad ** 2
            weights[i] = (weights[i] - rate * (first[i] / (1 - 0.9 ** step))
                          / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return QualityModel(*weights)


def fit(sample: DataFrame) -> QualityModel:
    """Fit the network on a bounded sample of (doc_id, text, label, share) rows.

    A very long text of the sample counts with ``BLOCK`` passages spread evenly
    over it. With labels of one class only, every text gets that class.
    """

    def run(batches: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = batch.slice(at, 64).to_pylist()
                encoded = []
                for r in rows:
                    x = passages(r["text"])
                    if len(x) > BLOCK:
                        x = x[np.linspace(0, len(x) - 1, BLOCK).astype(int)]
                    encoded.append(x.astype(np.float16).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(encoded, pa.binary()), pa.array([r["label"] for r in rows], pa.int32()),
                     pa.array([r["share"] for r in rows], pa.float64())], names=["x", "label", "share"])

    rows = sample.select("text", "label", "share").mapInArrow(
        run, "x binary, label int, share double").collect()
    y = np.array([r.label for r in rows], dtype=np.float32)
    if not len(y) or y.min() == y.max():
        zero = np.zeros((WIDTH + 1, HIDDEN), dtype=np.float32)
        return QualityModel(zero, zero[:HIDDEN, :ATTENTION], zero[:HIDDEN, :ATTENTION],
                            zero[0, :ATTENTION], np.zeros(HIDDEN + 1, dtype=np.float32),
                            5.0 if not len(y) or y[0] else -5.0)
    bags = [np.frombuffer(r.x, dtype=np.float16).reshape(-1, WIDTH) for r in rows]
    starts = np.cumsum([0, *map(len, bags[:-1])])
    model = fit_bags(np.concatenate(bags).astype(np.float32), starts, y)
    share = min(max(rows[0].share, 0.01), 0.99)
    model.shift = float(np.log(share / (1 - share)))
    return model


def score_texts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The quality of every whole text: doc_id and score. A null text is an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned on four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    usable = fold(F.col("doc_id"), 5) != 0
    model = fit(training_sample(docs, read_table(spark, folder, "labels"), "quality", usable, SAMPLE))
    return score_texts(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
