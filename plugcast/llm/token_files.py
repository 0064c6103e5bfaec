"""Token ids of a corpus in binary files from which single documents can be read.

A file is a row of independent zstandard frames: one for each document with its
ids, then one with the documents' numbers. It ends with a seek table in the
public Zstandard Seekable Format: the packed size, unpacked size and checksum of
every frame. Any zstandard tool can unpack the file; this module's reader seeks
to the frames of the documents it is asked for and checks them.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plugcast.llm.byte_pairs import PARTS, WORD_START, byte_characters
from plugcast.llm.tables import read_table, stored
from plugcast.session import run_folder

SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
CHECKSUMS = 0x80
NO_ID = np.iinfo(np.int64).min
#: Codes that a worker keeps, and their mean length in characters, before it starts afresh.
CACHED_WORDS, CACHED_LENGTH = 1_500_000, 15
MARKS = ".,;:!?"
#: White space before a space, which then need not begin a word.
BLANKS = re.compile(r"\s ")


class _Codes(dict):
    """Ids of words that stand after ``lead``, made on first sight."""

    def __init__(self, encode: Callable[[str], bytes], lead: str) -> None:
        self._encode, self._lead = encode, lead

    def __missing__(self, word: str) -> bytes:
        code = self[word] = self._encode(self._lead + word)
        return code


class LibraryWords:
    """Encodes texts with the tokenizers library, which gets each part of a word once.

    Byte-level vocabularies never join a part across the space before a word, so the ids
    of a text are those of its words in a row.
    """

    def __init__(self, file: str) -> None:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(file)
        self.width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._tokenize = tokenizer.model.tokenize
        self._characters_of = dict(enumerate(byte_characters()))
        self._first, self._next = _Codes(self._encode, ""), _Codes(self._encode, " ")
        self._special = {t.content: i.to_bytes(self.width, "little")
                         for i, t in tokenizer.get_added_tokens_decoder().items()}
        self._parting = re.compile("|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) or "(?!)")
        self._characters = 0

    def _encode(self, word: str) -> bytes:
        # Most words are letters only, or letters and one mark; the pattern parts the others.
        spaced = word[:1] == " "
        letters = word[1:] if spaced else word
        if not letters.isalpha():
            if letters[-1:] in MARKS and letters[:-1].isalpha():
                return (self._next if spaced else self._first)[letters[:-1]] + self._first[letters[-1]]
            parts = PARTS.findall(word)
            if len(parts) != 1:
                return b"".join(self._next[p[1:]] if len(p) > 1 and p[0] == " " else self._first[p] for p in parts)
        self._characters += len(word)
        # The library's model takes texts in which a character stands for each byte.
        tokens = self._tokenize(word.encode().decode("latin-1").translate(self._characters_of))
        return array("H" if self.width == 2 else "I", [t.id for t in tokens]).tobytes()

    def _piece(self, text: str) -> bytes:
        first, *rest = WORD_START.split(text) if BLANKS.search(text) else text.split(" ")
        return self._first[first] + b"".join(map(self._next.__getitem__, rest))

    def text(self, text: str) -> bytes:
        """The ids of a whole text, packed in ``width`` bytes each."""
        if len(self._first) + len(self._next) > CACHED_WORDS or self._characters > CACHED_WORDS * CACHED_LENGTH:
            self._first.clear()
            self._next.clear()
            self._characters = 0
        coded, at = b"", 0
        for found in self._parting.finditer(text):
            coded += (self._piece(text[at:found.start()]) if found.start() > at else b"") + self._special[found[0]]
            at = found.end()
        return coded + self._piece(text[at:]) if at < len(text) else coded


@functools.cache
def _codes(tokenizer_file: str) -> LibraryWords:
    """The worker's word codes of a tokenizer file."""
    return LibraryWords(tokenizer_file)


class TokenFileWriter:
    """Writes one file, a frame at a time."""

    def __init__(self, stream, width: int) -> None:
        self._stream, self._width = stream, width
        self._pack = zstandard.ZstdCompressor(level=1, write_content_size=True).compress
        self._table: list[bytes] = []
        self._ids: list[int] = []

    def _frame(self, data: bytes) -> None:
        packed = self._pack(data)
        self._stream.write(packed)
        check = xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
        self._table.append(struct.pack("<III", len(packed), len(data), check))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._ids.append(NO_ID if doc_id is None else doc_id)
        self._frame(ids)

    def close(self) -> None:
        self._frame(struct.pack("<q", self._width) + np.array(self._ids, dtype="<i8").tobytes())
        table = b"".join(self._table) + struct.pack("<IBI", len(self._table), CHECKSUMS, SEEKABLE)
        self._stream.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self._stream.close()


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, stream) -> None:
        self._stream = stream
        size = stream.size()
        stream.seek(size - 9)
        frames, flags, magic = struct.unpack("<IBI", stream.read(9))
        if magic != SEEKABLE or flags != CHECKSUMS:
            raise ValueError("not a token file: it has no seek table with checksums")
        stream.seek(size - 9 - 12 * frames)
        table = np.frombuffer(stream.read(12 * frames), dtype="<u4").reshape(-1, 3).astype(np.int64)
        self._at = np.concatenate([[0], np.cumsum(table[:, 0])])
        self._table = table
        head = self._read(frames - 1)
        self.width = struct.unpack_from("<q", head)[0]
        self.doc_ids = np.frombuffer(head, dtype="<i8", offset=8)
        self.lengths = table[:-1, 1] // self.width

    def _read(self, frame: int) -> bytes:
        self._stream.seek(int(self._at[frame]))
        data = zstandard.ZstdDecompressor().decompress(
            self._stream.read(int(self._table[frame, 0])), max_output_size=int(self._table[frame, 1]))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self._table[frame, 2]:
            raise ValueError(f"frame {frame} does not match its checksum")
        return data

    def ids(self, position: int) -> np.ndarray:
        """All ids of the document at ``position`` of the file, as 32-bit numbers."""
        return np.frombuffer(self._read(position), dtype=f"<u{self.width}").astype("<u4")


def open_file(path: str) -> TokenFile:
    """The token file at a path or URI of any file system that Arrow knows."""
    files, inner = pyarrow.fs.FileSystem.from_uri(path)
    return TokenFile(files.open_input_file(inner))


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0,
                      parts: int | None = None) -> DataFrame:
    """Encode every text and write the ids in ascending ``doc_id`` order.

    ``end_id`` closes each document; a null text is an empty one. Documents
    without an id come first, and rows that share an id follow one another,
    ordered by text. Returns one row per file: part, file, documents, tokens.
    A repeated task attempt writes a new file; only the files listed here count.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterable) -> Iterator:
        import pyarrow as pa

        codes = _codes(tokenizer_file)
        width = codes.width
        end = end_id.to_bytes(width, "little")
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.zst"
        writer, documents, tokens = None, 0, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    files, inner = pyarrow.fs.FileSystem.from_uri(path)
                    files.create_dir(os.path.dirname(inner), recursive=True)
                    writer = TokenFileWriter(files.open_output_stream(inner, compression=None), width)
                ids = codes.text(text.as_py() or "") + end
                writer.add(doc_id, ids)
                documents, tokens = documents + 1, tokens + len(ids) // width
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "file": [path],
                 "documents": pa.array([documents], pa.int64()),
                 "tokens": pa.array([tokens], pa.int64())})

    ordered = (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(write, "part int, file string, documents long, tokens long"),
                  "token_file_list")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the listed files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it, over all files.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, so the running sum in one task stays small.
    placed = files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))

    def read(batches: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for row in batch.to_pylist():
                found = open_file(row["file"])
                starts = row["start"] + np.cumsum(found.lengths) - found.lengths
                checks = [zlib.crc32(found.ids(i).tobytes()) for i in range(len(found.doc_ids))]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": pa.array(found.doc_ids, pa.int64(), mask=found.doc_ids == NO_ID),
                     "start": pa.array(starts, pa.int64()),
                     "n_tokens": pa.array(found.lengths, pa.int64()),
                     "ids_crc32": pa.array(checks, pa.int64())})

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(parts, "file").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus as token files, read back document by document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(read_table(spark, folder, "documents"), tokenizer,
                              run_folder(spark, "token_files"))
    return read_token_files(files)
