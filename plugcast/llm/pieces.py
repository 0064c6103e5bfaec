"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds all pieces. One pass over a word reports, at each position,
every piece that ends there; each report relaxes the best score of that position.
The result is the segmentation with the highest total piece score. Characters
without a piece become byte pieces, so decoding gives back the exact text.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.llm.mixing import mix
from plugcast.llm.tables import read_table
from plugcast.llm.words import MARKED, WordCodes

SPACE = "▁"
#: How far below the worst piece a character without a piece scores.
UNKNOWN_PENALTY = 10.0
#: Coded words that one Python worker keeps.
WORDS_KEPT = 250_000
#: A letter with a mark right after it.
JOINT = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ][!-&(-/:-@\[-`{-~]")


class Pieces:
    """The pieces of one model file, with their automaton."""

    def __init__(self, model_file: str) -> None:
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self._automaton = ahocorasick.Automaton()
        self._bytes, self._single = {}, set()
        self.spelled: list[bytes] = []
        worst = 0.0
        for i in range(model.get_piece_size()):
            piece, score = model.id_to_piece(i), model.get_score(i)
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self._bytes[value] = i
                self.spelled.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.spelled.append(b"")
            else:
                if SPACE in piece.lstrip(SPACE):
                    raise ValueError(f"piece {piece!r} reaches across words")
                self._automaton.add_word(piece, (i, score, len(piece)))
                self.spelled.append(piece.replace(SPACE, " ").encode())
                worst = min(worst, score)
                if len(piece) == 1:
                    self._single.add(piece)
        if len(self._bytes) < 256:
            raise ValueError("the model has no byte pieces, so some texts cannot be restored")
        self._automaton.make_automaton()
        self._unknown = worst - UNKNOWN_PENALTY
        # Marks can be coded apart from the letters before them unless a piece holds both.
        joint = any(JOINT.search(p) for p in self._automaton.keys())
        self.codes = WordCodes(lambda words: [np.array(self.word(w), "<i4").tobytes() for w in words],
                               None if joint else MARKED, WORDS_KEPT)

    def word(self, text: str) -> list[int]:
        """Piece ids of one word with the spaces before it."""
        # A literal mark for spaces has to be told from a space, so it becomes bytes.
        chars = text.replace(SPACE, "﷐").replace(" ", SPACE)
        n = len(chars)
        best, back, ids = [0.0] + [-np.inf] * n, [0] * (n + 1), [-1] * (n + 1)
        filled = 0

        def unknown(upto: int) -> None:
            for at in range(filled, upto):
                if chars[at] not in self._single and best[at] + self._unknown > best[at + 1]:
                    best[at + 1], back[at + 1], ids[at + 1] = best[at] + self._unknown, at, -1

        for end, (piece, score, length) in self._automaton.iter(chars):
            if end > filled:
                unknown(end)
                filled = end
            start = end + 1 - length
            if best[start] + score > best[end + 1]:
                best[end + 1], back[end + 1], ids[end + 1] = best[start] + score, start, piece
        unknown(n)
        found, at = [], n
        while at:
            if ids[at] >= 0:
                found.append(ids[at])
            else:
                char = chars[back[at]:at].replace("﷐", SPACE)
                found += [self._bytes[b] for b in reversed(char.encode())]
            at = back[at]
        return found[::-1]

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit numbers; an empty text has none."""
        return self.codes.text(" " + text) if text else b""

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ``encode`` was given."""
        return b"".join(map(self.spelled.__getitem__, ids))[1:].decode()


@functools.cache
def pieces(model_file: str) -> Pieces:
    """The model, loaded once in each Python worker."""
    return Pieces(model_file)


def _types(df: DataFrame, names: tuple[str, ...]) -> str:
    """The named columns as the end of a schema."""
    return "".join(f", {n} {df.schema[n].dataType.simpleString()}" for n in names)


def encode(docs: DataFrame, model_file: str, also: tuple[str, ...] = ()) -> DataFrame:
    """Piece ids of every whole text: doc_id, piece_ids and the columns ``also``.

    A null text has no ids.
    """

    def run(batches: Iterable) -> Iterator:
        import pyarrow as pa

        model = pieces(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                codes = [model.encode(t.as_py() or "") for t in part.column(1)]
                ends = np.cumsum([0, *map(len, codes)]) // 4
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(codes), "<i4"))),
                     *part.columns[2:]], names=["doc_id", "piece_ids", *also])

    return docs.select("doc_id", "text", *also).mapInArrow(
        run, "doc_id long, piece_ids array<int>" + _types(docs, also))


def decode(encoded: DataFrame, model_file: str, also: tuple[str, ...] = ()) -> DataFrame:
    """The texts of ``encode``'s ids: doc_id, piece_ids, text and the columns ``also``.

    No ids give an empty text.
    """

    def run(batches: Iterable) -> Iterator:
        import pyarrow as pa

        model = pieces(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [model.decode(ids.values.to_numpy().tolist()) if ids.is_valid else ""
                         for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), *part.columns[2:]],
                    names=["doc_id", "piece_ids", "text", *also])

    return encoded.select("doc_id", "piece_ids", *also).mapInArrow(
        run, "doc_id long, piece_ids array<int>, text string" + _types(encoded, also))


def encoded_pieces(spark: SparkSession, docs: DataFrame, folder: str,
                   also: tuple[str, ...] = ()) -> DataFrame:
    """Piece ids of ``docs``, with the digest of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode(encode(docs, model, also), model, also).select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
        F.sha2("text", 256).alias("text_sha256"), *also)


def encoded_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of ``docs`` with each one's place in the mixture of their sources.

    Files are not read back in the order in which they were written, so the place
    is a column: sorting by it gives the mixed order.
    """
    placed = mix(docs.select("doc_id", "text", "source")).select("row.doc_id", "row.text", "place")
    return encoded_pieces(spark, placed, folder, ("place",))


def corpus_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document."""
    return encoded_pieces(spark, read_table(spark, folder, "documents"), folder)
