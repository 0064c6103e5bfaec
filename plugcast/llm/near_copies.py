"""Similarity join of texts on shared word runs, with Bayesian candidate pruning.

Texts are sets of five-word shingles; two texts are linked when the Jaccard
similarity of their sets is at least 0.8. Texts that agree in a band of MinHash
values are compared value by value. A pair is dropped as soon as the posterior
probability of reaching the threshold is below a tolerance; the others are
verified on the full sets. Comparison runs inside blocks of bounded size, so a
large group of near copies is spread over many tasks, and no table of pairs is
ever written: tasks return each text's number of links and a link towards the
smallest text it reached.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.llm.graph import components
from plugcast.llm.shingles import WordHasher, multipliers, shingles, signature
from plugcast.llm.tables import read_table, select_rows, stored, text_digest

WORDS = 5
SIMILARITY = 0.8
HASHES, BAND = 64, 4
TOLERANCE = 1e-3
STEP = 8
#: Texts of a group that one task compares with as many others.
BLOCK = 256


@functools.cache
def least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """How many of the first 8, 16, ... MinHash values must agree to go on.

    With a uniform prior, the posterior after m of n agreeing values is
    Beta(m + 1, n - m + 1); its tail above the threshold is a binomial sum.
    """
    def tail(m: int, n: int) -> float:
        return sum(math.comb(n + 1, j) * threshold ** j * (1 - threshold) ** (n + 1 - j)
                   for j in range(m + 1))

    return tuple(next(m for m in range(n + 1) if tail(m, n) >= tolerance)
                 for n in range(STEP, HASHES + 1, STEP))


def surviving(a: np.ndarray, b: np.ndarray, least: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of two signature blocks that the incremental comparison keeps."""
    i, j = np.divmod(np.arange(len(a) * len(b)), len(b))
    same = np.zeros(len(i), dtype=np.int16)
    for k, needed in enumerate(least):
        part = slice(k * STEP, (k + 1) * STEP)
        same += (a[i, part] == b[j, part]).sum(axis=1, dtype=np.int16)
        kept = same >= needed
        i, j, same = i[kept], j[kept], same[kept]
    return i, j


def set_rows(docs: DataFrame) -> DataFrame:
    """Each text's shingle set as a 16-byte key, with its MinHash signature.

    Returns doc_id, digest (of the text), key and signature. Texts without words
    have a null key and are linked to nothing.
    """
    def run(batches: Iterable) -> Iterator:
        import pyarrow as pa

        hasher, factors = WordHasher(), multipliers(HASHES)
        for batch in batches:
            keys, signatures = [], []
            for text in batch.column(2):
                values = shingles(hasher.words(text.as_py() or ""), WORDS)
                found = len(values) > 0
                keys.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest() if found else None)
                signatures.append(signature(values, factors).tobytes() if found else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.binary())], names=["doc_id", "digest", "key", "signature"])

    return docs.select("doc_id", text_digest(F.col("text")).alias("digest"), "text").mapInArrow(
        run, "doc_id long, digest binary, key binary, signature binary")


def _in_blocks(members: DataFrame, group: str, sizes: DataFrame) -> DataFrame:
    """Members dealt to pairs of blocks, so that any two of a group meet once.

    A group of n texts has n / BLOCK blocks. Each row says in ``left`` and
    ``right`` whether it stands on that side of its pair of blocks.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("key", F.lit("block")), blocks).cast("int")
    return (members.join(sizes, group).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("pair", F.struct(F.least("own", "other").alias("a"),
                                         F.greatest("own", "other").alias("b")))
            .withColumn("left", F.col("own") == F.col("pair.a"))
            .withColumn("right", F.col("own") == F.col("pair.b")).drop("n", "own", "other"))


def _compared(dealt: DataFrame, group: str, verify: bool, similarity: float,
              tolerance: float) -> DataFrame:
    """``(src, dst, links)`` from every pair of blocks: one row for each linked text.

    ``dst`` is a text of the same connected part; ``links`` counts the documents
    behind the linked texts. With ``verify``, the full sets decide.
    """
    least = least_matches(similarity, tolerance)

    def blocks(batches: Iterable) -> Iterator[list[dict]]:
        """Runs of rows with the same pair of blocks; rows arrive sorted by it."""
        held, last = [], None
        for row in (r for b in batches for at in range(0, b.num_rows, 64) for r in b.slice(at, 64).to_pylist()):
            name = (row[group], row["pair"]["a"], row["pair"]["b"])
            if name != last and held:
                yield held
                held = []
            held.append(row)
            last = name
        if held:
            yield held

    def similar(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, list[dict], list[dict], bool]:
        left = [r for r in rows if r["left"]]
        right = [r for r in rows if r["right"]]
        alone = left[0]["right"]
        table = [np.frombuffer(b"".join(r["signature"] for r in side), "<u4").reshape(-1, HASHES)
                 for side in (left, right)]
        found = [surviving(table[0][at:at + 64], table[1], least) for at in range(0, len(left), 64)]
        i = np.concatenate([a + 64 * k for k, (a, _) in enumerate(found)])
        j = np.concatenate([b for _, b in found])
        if alone:
            i, j = i[i < j], j[i < j]
        return i, j, left, right, alone

    def verified(i: np.ndarray, j: np.ndarray, left: list[dict], right: list[dict]) -> np.ndarray:
        sets = [[np.frombuffer(r["shingles"], "<u8") for r in side] for side in (left, right)]
        _, codes = np.unique(np.concatenate(sets[0] + sets[1]), return_inverse=True)
        cuts = np.cumsum([len(s) for s in sets[0] + sets[1]])[:-1]
        parts = np.split(codes, cuts)
        present, good = np.zeros(codes.max() + 1, dtype=bool), np.zeros(len(i), dtype=bool)
        order, last = np.argsort(i, kind="stable"), -1
        for k in order:
            if i[k] != last:
                if last >= 0:
                    present[parts[last]] = False
                last = i[k]
                present[parts[last]] = True
            other = parts[len(left) + j[k]]
            both = int(np.count_nonzero(present[other]))
            good[k] = both >= similarity * (len(parts[last]) + len(other) - both) - 1e-9
        return good

    def run(batches: Iterable) -> Iterator:
        import pyarrow as pa

        out: list[tuple] = []
        for rows in blocks(batches):
            if len(rows) < 2 or not any(r["left"] for r in rows) or not any(r["right"] for r in rows):
                continue
            i, j, left, right, alone = similar(rows)
            if verify and len(i):
                good = verified(i, j, left, right)
                i, j = i[good], j[good]
            if not len(i):
                continue
            keys = [r["key"] for r in left] + ([] if alone else [r["key"] for r in right])
            copies = np.array([r["copies"] for r in left] + ([] if alone else [r["copies"] for r in right]))
            j = j + (0 if alone else len(left))
            links = np.bincount(i, copies[j], len(keys)) + np.bincount(j, copies[i], len(keys))
            root = np.arange(len(keys))
            while True:  # the smallest position of each connected part
                new = root.copy()
                np.minimum.at(new, i, root[j])
                np.minimum.at(new, j, root[i])
                new = new[new]
                if (new == root).all():
                    break
                root = new
            out += [(keys[k], keys[root[k]], int(links[k])) for k in np.flatnonzero(links)]
            if len(out) > 10_000:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), types)], names=["src", "dst", "links"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), types)], names=["src", "dst", "links"])

    import pyarrow as pa

    types = (pa.binary(), pa.binary(), pa.int64())
    parts = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (dealt.repartition(parts, group, "pair").sortWithinPartitions(group, "pair")
            .mapInArrow(run, "src binary, dst binary, links long"))


def _with_shingles(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The full shingle set of the listed texts: one document is read for each."""
    def run(batches: Iterable) -> Iterator:
        import pyarrow as pa

        hasher = WordHasher()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                values = [shingles(hasher.words(t.as_py()), WORDS).tobytes() for t in part.column(1)]
                # The digest leaves out white space, so a text can have another set than its key.
                own = [hashlib.blake2b(v, digest_size=16).digest() == k.as_py()
                       for v, k in zip(values, part.column(0))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(values, pa.binary())],
                                                 names=["key", "shingles"]).filter(pa.array(own, pa.bool_()))

    same = [F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id")]
    texts = docs.select(*same, text_digest(F.col("text")).alias("digest"), "text").join(
        keys.select(*same, "digest", "key"), ["no_id", "id", "digest"]).select("key", "text")
    return texts.mapInArrow(run, "key binary, shingles binary")


def link_texts(docs: DataFrame, similarity: float = SIMILARITY,
               tolerance: float = TOLERANCE) -> DataFrame:
    """Near copies of every document: doc_id, digest, class_id, n_links, kept.

    ``class_id`` is the smallest doc_id that the document reaches over links,
    ``n_links`` the number of documents linked to it, copies included, and
    ``kept`` marks one document of each class: the one with the smallest doc_id.
    Documents without an id come last: class_id is null only if no document of the
    class has one. Texts without words stay on their own. Rows that repeat an id and
    a text count as one, and so do equal texts without an id.
    """
    rows = stored(set_rows(docs), "near_copies")
    known = rows.where("key is not null").dropDuplicates(["doc_id", "digest", "key"])
    no_id = F.col("doc_id").isNull().alias("no_id")
    first = F.min(F.struct(no_id, "doc_id", "digest", "signature"))
    texts = stored(known.groupBy("key").agg(first.alias("first"), F.count("*").alias("copies"))
                   .select("key", "first.*", "copies").drop("no_id"), "near_copies")

    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("signature", 4 * BAND * b + 1, 4 * BAND))
                      for b in range(HASHES // BAND)])
    banded = texts.select("key", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    dealt = _in_blocks(banded, "band", shared).join(texts.select("key", "signature", "copies"), "key")
    likely = components(_compared(dealt, "band", False, similarity, tolerance))

    likely = stored(likely.select(F.col("node").alias("key"), F.col("root").alias("part")), "near_copies")
    members = likely.join(texts, "key")
    full = members.join(_with_shingles(docs, members.select("doc_id", "digest", "key"))
                        .dropDuplicates(["key"]), "key").drop("doc_id", "digest")
    sizes = likely.groupBy("part").agg(F.count("*").alias("n"))
    links = stored(_compared(_in_blocks(full, "part", sizes), "part", True, similarity, tolerance),
                   "near_copies")
    counts = links.groupBy(F.col("src").alias("key")).agg(F.sum("links").alias("links"))
    roots = components(links).withColumnRenamed("node", "key")
    classes = (texts.select("key", "doc_id", "digest", "copies").join(counts, "key", "left")
               .join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")))
    heads = classes.groupBy("root").agg(F.min(F.struct(no_id, "doc_id", "digest")).alias("head"))
    classes = classes.join(heads, "root").select(
        "key", "head", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("doc_id", "digest", "key").join(classes, "key", "left").select(
        "doc_id", "digest", F.coalesce("head.doc_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.struct(no_id, "doc_id", "digest") == F.col("head"), F.lit(True)).alias("kept"))


def corpus_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy class of every document, with its number of links."""
    return link_texts(read_table(spark, folder, "documents")).drop("digest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-copy class."""
    return select_rows(docs, link_texts(docs).where("kept").select("doc_id", "digest").distinct())
