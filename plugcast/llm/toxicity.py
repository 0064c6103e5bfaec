"""Toxic texts by a support vector machine on a subsequence string kernel.

The kernel compares two words by the letter triples they share in order, gaps
allowed: a triple counts less the more letters it spans. Inserted characters
and new endings therefore leave most of an insult's weight in place. Landmark
words (the Nystroem method) turn the kernel into a plain vector space, where the
machine is linear. There, its decision is one weight for each letter triple, so
scoring a word is a sum over its triples. A text scores as its worst word.

Labels belong to whole documents. Spans that stand significantly more often in
toxic documents than in clean ones show which words of toxic sentences are to
blame; a quotation or a wrong label does not clear them. The words of clean
sentences are the other class.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.llm.labelled import fold, training_sample
from plugcast.llm.tables import read_table

#: Labelled documents of each class that the machine is fitted on, at most.
SAMPLE = 2_000
#: Clean words among which false alarms are looked for while fitting, at most.
CLEAN_WORDS = 100_000
#: How many times as often as in clean documents a word to blame stands in toxic ones.
TIMES = 10
#: Words to blame that the machine learns from, at most: those in most documents.
BLAMED_WORDS = 2_000
GAP = 0.7
WINDOW = 14
LANDMARKS = 256
SYMBOLS = 64
GRAM, STEM = 4, 9
THRESHOLD = 0.7
ALARM_COST = 5.0
CACHED_WORDS = 200_000

_OUTER = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])) + "«»“”„¿¡…"
#: Single characters set apart, as in a word that is spelled out.
_SPELLED = re.compile(r"(?<!\S)(?:\w[ .*_-]){3,}\w(?!\S)")


def spans(text: str) -> set[str]:
    """The distinct words of a text in lower case, and words spelled out letter by letter."""
    text = text.lower()
    found = set(text.split())
    found.update(re.sub(r"\W|_", "", m) for m in _SPELLED.findall(text))
    return found


def _symbols(word: str) -> list[int]:
    """Codes of a word's characters between two edge marks."""
    codes = [ord(c) - 96 if "a" <= c <= "z" else 28 + ord(c) % (SYMBOLS - 28) for c in word]
    return [0, *codes, 27]


def _triples(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all letter triples in ``n`` characters, with unit total weight."""
    at = np.array(list(itertools.combinations(range(n), 3)), dtype=np.int64).reshape(-1, 3)
    weight = GAP ** (at[:, 2] - at[:, 0] - 2.0) if len(at) else np.zeros(0)
    return at, weight / max(1e-9, np.sqrt((weight ** 2).sum()))


_TRIPLES = [_triples(n) for n in range(WINDOW + 1)]


def _windows(words: Iterable[str]) -> tuple[list[int], dict[int, tuple[list[int], list[list[int]]]]]:
    """Each word's windows of at most ``WINDOW`` characters, grouped by length."""
    by_length: dict[int, tuple[list[int], list[list[int]]]] = {}
    for i, word in enumerate(words):
        codes = _symbols(word.strip(_OUTER))
        for at in range(0, max(1, len(codes) - WINDOW + WINDOW // 2), WINDOW // 2):
            part = codes[at:at + WINDOW]
            owner, rows = by_length.setdefault(len(part), ([], []))
            owner.append(i)
            rows.append(part)
    return by_length


def _codes(rows: np.ndarray) -> np.ndarray:
    at, _ = _TRIPLES[rows.shape[1]]
    return (rows[:, at[:, 0]] * SYMBOLS + rows[:, at[:, 1]]) * SYMBOLS + rows[:, at[:, 2]]


def vectors(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Landmarks: the letter triples that occur in ``words``, and each word's weights on them."""
    rows = [np.array([_symbols(w.strip(_OUTER))[:WINDOW]]) for w in words]
    triples = np.unique(np.concatenate([_codes(r)[0] for r in rows]))
    out = np.zeros((len(words), len(triples)), dtype=np.float32)
    for i, row in enumerate(rows):
        np.add.at(out[i], np.searchsorted(triples, _codes(row)[0]), _TRIPLES[row.shape[1]][1])
    return triples, out


def kernel(words: list[str], triples: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Similarity of each word's first window to each landmark."""
    out = np.zeros((len(words), len(landmarks)), dtype=np.float32)
    table = np.vstack([landmarks.T, np.zeros((1, len(landmarks)), dtype=np.float32)])
    place = np.full(SYMBOLS ** 3, len(triples), dtype=np.int32)
    place[triples] = np.arange(len(triples))
    for i, word in enumerate(words):
        row = np.array([_symbols(word.strip(_OUTER))[:WINDOW]])
        out[i] = _TRIPLES[row.shape[1]][1].astype(np.float32) @ table[place[_codes(row)[0]]]
    return out


@dataclass
class ToxicityModel:
    """A weight for each letter triple, and the line from margins to probabilities."""

    weights: np.ndarray
    slope: float
    offset: float
    _seen: dict = field(default_factory=dict, repr=False)

    def margins(self, words: list[str]) -> np.ndarray:
        """The decision value of each word: the largest over its windows."""
        out = np.full(len(words), -9.0, dtype=np.float32)
        for length, (owner, rows) in _windows(words).items():
            weight = _TRIPLES[length][1].astype(np.float32)
            for at in range(0, len(rows), 4096):
                value = self.weights[_codes(np.array(rows[at:at + 4096]))] @ weight
                np.maximum.at(out, owner[at:at + 4096], value)
        return out

    def worst(self, text: str, apart: frozenset[str] = frozenset()) -> float:
        """The margin of the worst word of a text, those in ``apart`` left out.

        A text without words is clean.
        """
        words = spans(text)
        if apart:
            words = {w for w in words if w.strip(_OUTER) not in apart}
        new = [w for w in words if w not in self._seen]
        if new:
            if len(self._seen) + len(new) > CACHED_WORDS:
                self._seen.clear()
                new = list(words)
            self._seen.update(zip(new, self.margins(new).tolist()))
        return max(map(self._seen.__getitem__, words), default=-9.0)

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.worst(text or "") + self.offset, -30, 30))))


def _linear_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """A linear SVM with squared hinge loss, by Newton steps on the rows inside the margin."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)]).astype(np.float64)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + ridge * np.eye(x.shape[1]), a.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _per_text(sample: DataFrame, parts_of: Callable[[str, int], set[str]]) -> DataFrame:
    """A row (part, label) for each distinct part of each sampled text."""

    def run(batches: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                parts, labels = [], []
                for row in batch.slice(at, 64).to_pylist():
                    own = parts_of(row["text"], row["label"])
                    parts += own
                    labels += [row["label"]] * len(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts, pa.string()), pa.array(labels, pa.int32())],
                    names=["part", "label"])

    return sample.select("text", "label").mapInArrow(run, "part string, label int")


def _class_sizes(sample: DataFrame) -> tuple[int, int]:
    """The number of clean and of toxic documents."""
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    return size.get(0, 0), size.get(1, 0)


def letter_runs(word: str) -> set[str]:
    """Short runs anywhere in a word between edge marks, and its beginnings.

    Insults with many endings share no word, but a stem.
    """
    edged = f"^{word}$"
    return {edged[i:i + GRAM] for i in range(max(1, len(edged) - GRAM + 1))}.union(
        edged[:n] for n in range(GRAM + 1, min(len(edged), STEM) + 1))


def blamed_spans(sample: DataFrame, clean: int, toxic: int) -> dict[str, float]:
    """Letter runs, with their surprise, at so many more places of toxic documents than of clean ones that
    chance is ruled out. ``clean`` and ``toxic`` are the numbers of documents.

    Documents are counted too, as one can repeat a rare word at many places.
    """
    if not clean or not toxic:
        return {}

    def grams(text: str, label: int) -> set[str]:
        words = [w.strip(_OUTER) for w in text.lower().split()]
        return {f"{run} {before}" for before, w in zip(["", *words], words) for run in letter_runs(w)}

    def runs(text: str, label: int) -> set[str]:
        return {g.split(" ", 1)[0] for g in grams(text, label)}

    share = toxic / (clean + toxic)
    bad, good = F.col("toxic"), F.col("all") - F.col("toxic")
    # Chernoff's bound: minus the logarithm of the chance of so many toxic places.
    surprise = bad * F.log(bad / (F.col("all") * share)) + F.when(
        good > 0, good * F.log(good / (F.col("all") * (1 - share)))).otherwise(0.0)
    often = (bad >= 3) & (bad * clean >= TIMES * good * toxic)
    spread = (_per_text(sample, runs).groupBy("part")
              .agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).where(often).select("part"))
    found = (_per_text(sample, grams).distinct()
             .groupBy(F.substring_index("part", " ", 1).alias("part"))
             .agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
             .where(often).join(spread, "part").select("part", surprise.alias("surprise"))).cache()
    # Every run counts as a trial.
    least = float(np.log(100 * max(1, found.count())))
    blamed = {r.part: r.surprise for r in found.where(F.col("surprise") >= least).collect()}
    found.unpersist()
    return blamed


def fit(sample: DataFrame, threshold: float = THRESHOLD) -> ToxicityModel:
    """Fit the machine on a bounded sample of (doc_id, text, label) rows.

    Without examples of both classes, every text scores as clean.
    """
    clean, toxic = _class_sizes(sample)
    blamed = blamed_spans(sample, clean, toxic)
    flat = ToxicityModel(np.zeros(SYMBOLS ** 3, dtype=np.float32), 0.0, -6.0)
    if not blamed:
        return flat

    def words(text: str, label: int) -> set[str]:
        own = {w.strip(_OUTER) for w in spans(text)}
        if not label:
            return own
        # Words that merely keep an insult company surprise much less than it does.
        blame = {w: max(blamed.get(r, 0.0) for r in letter_runs(w)) for w in own}
        return {w for w, b in blame.items() if b and 2 * b >= max(blame.values())}

    seen = (_per_text(sample, words).withColumnRenamed("part", "word").groupBy("word")
            .agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).where("length(word) > 2"))
    often = F.col("toxic") * clean >= TIMES * (F.col("n") - F.col("toxic")) * toxic
    blamed_words = (seen.where((F.col("toxic") > 0) & often).orderBy(F.col("n").desc(), "word")
                    .limit(BLAMED_WORDS).collect())
    bad = [r.word for r in blamed_words]
    # A word counts as often as there are documents that it explains.
    weight = np.array([float(r.toxic) for r in blamed_words])
    good = [r.word for r in seen.where("toxic = 0").orderBy(F.col("n").desc(), F.xxhash64("word"))
            .limit(CLEAN_WORDS).select("word").collect()]
    if not bad or not good:
        return flat
    chosen = good[:4000]
    model = flat
    for _ in range(5):
        triples, marks = vectors([*bad[:LANDMARKS // 2], *chosen[-(LANDMARKS // 2):]])
        values, axes = np.linalg.eigh((marks @ marks.T).astype(np.float64))
        whiten = axes[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
        x = kernel([*bad, *chosen], triples, marks) @ whiten
        y = np.concatenate([np.ones(len(bad)), -np.ones(len(chosen))])
        cost = np.concatenate([weight * len(chosen) / weight.sum(), np.ones(len(chosen))])
        w = _linear_machine(x, y, cost)
        weights = np.zeros(SYMBOLS ** 3, dtype=np.float32)
        weights[triples] = marks.T @ (whiten @ w[:-1])
        model = ToxicityModel(weights, 1.0, float(w[-1]))
        margin = model.margins(good) + w[-1]
        worst = np.argsort(-margin)[:1500]
        known = set(chosen)
        new = [good[i] for i in worst if margin[i] > -0.7 and good[i] not in known]
        if not new:
            break
        chosen += new[::-1]
    # Words to blame that a clean document quotes do not move the threshold.
    margins = _worst_words(sample, model, frozenset(bad))
    low, high = best_gap(np.array([m for label, m in margins if not label]),
                         np.array([m for label, m in margins if label]))
    cut = low + 0.6 * (high - low)
    slope = 4.0 / max(high - low, 0.05)
    return ToxicityModel(model.weights, slope, float(np.log(threshold / (1 - threshold)) - slope * cut))


def best_gap(harmless: np.ndarray, harmful: np.ndarray) -> tuple[float, float]:
    """Two neighbouring margins between which a threshold parts the classes best.

    A share of clean documents above it costs ``ALARM_COST`` times as much as the same
    share of toxic ones below it. Of gaps that do about equally well, the widest counts.
    """
    values = np.unique(np.concatenate([[-9.0], harmless, harmful, [9.0]]))
    alarms = 1 - np.searchsorted(np.sort(harmless), values[:-1], side="right") / max(1, len(harmless))
    missed = np.searchsorted(np.sort(harmful), values[:-1], side="right") / max(1, len(harmful))
    cost = ALARM_COST * alarms + missed
    width = np.where(cost <= cost.min() + 0.01, np.diff(values), -1.0)
    at = int(width.argmax())
    return float(values[at]), float(values[at + 1])


def _worst_words(sample: DataFrame, model: ToxicityModel, bad: frozenset[str]) -> list[tuple[int, float]]:
    """Label and worst margin of each document of the bounded sample.

    In clean documents, the words ``bad`` do not count.
    """
    weights = sample.sparkSession.sparkContext.broadcast(model.weights)

    def run(batches: Iterable) -> Iterator:
        import pyarrow as pa

        own = ToxicityModel(weights.value, 1.0, 0.0)
        for batch in batches:
            rows = batch.to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["label"] for r in rows], pa.int32()),
                 pa.array([own.worst(r["text"], frozenset() if r["label"] else bad) for r in rows],
                          pa.float64())], names=["label", "margin"])

    return [(r.label, r.margin) for r in sample.select("text", "label")
            .mapInArrow(run, "label int, margin double").collect()]


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The toxicity of every whole text: doc_id and score. A null text is an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.slope, model.offset))

    def run(batches: Iterable) -> Iterator:
        import pyarrow as pa

        own = ToxicityModel(*shared.value)
        for batch in batches:
            scores = [own.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def trained(spark: SparkSession, docs: DataFrame, folder: str) -> ToxicityModel:
    """The model fitted on two thirds of the labelled documents; the rest is held out."""
    usable = fold(F.col("doc_id"), 3) != 1
    return fit(training_sample(docs, read_table(spark, folder, "labels"), "toxic", usable, SAMPLE))


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = read_table(spark, folder, "documents")
    return score_texts(docs, trained(spark, docs, folder)).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the model does not reject; order and columns stay as they are."""
    model = trained(spark, docs, folder)
    names = docs.columns
    shared = spark.sparkContext.broadcast((model.weights, model.slope, model.offset))

    def run(batches: Iterable) -> Iterator:
        import pyarrow as pa

        own = ToxicityModel(*shared.value)
        for batch in batches:
            texts = batch.column(names.index("text"))
            yield batch.filter(pa.array([own.score(t.as_py()) < THRESHOLD for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
