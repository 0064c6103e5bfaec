"""Byte-pair encoding and decoding of whole texts with a public byte-level vocabulary.

Words that a worker has not met are merged together: their symbols lie in one
flat array, the rank of every neighbouring pair is found by binary search over
the sorted pair keys, and each round merges the lowest-ranked pair of every word
at all its places. A word leaves the array when none of its pairs can merge.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.llm.tables import read_table

#: How byte-level vocabularies of this kind part a text before merging.
PARTS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space that begins a word; no part reaches across it.
WORD_START = re.compile(r" (?=\S)")
#: Settings of a tokenizer file that this encoder follows; others are refused.
PLAIN = {"continuing_subword_prefix": None, "end_of_word_suffix": None, "dropout": None,
         "byte_fallback": False, "ignore_merges": False, "unk_token": None}
#: Codes that a worker keeps, and their mean length in characters, before it starts afresh.
CACHED_WORDS, CACHED_LENGTH = 1_000_000, 20
#: Characters of text that are encoded together.
BATCH_CHARACTERS = 1_000_000
NO_MERGE = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is visible, else one from U+0100 on."""
    visible = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), 256)}
    spare = itertools.count(256)
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class BytePairs:
    """Vocabulary, merges and special tokens of one tokenizer file (JSON, byte-level)."""

    def __init__(self, file: str) -> None:
        with open(file, encoding="utf-8") as stream:
            settings = json.load(stream)
        model = settings["model"]
        kind = (settings.get("pre_tokenizer") or {})
        special = settings.get("added_tokens") or []
        if (settings.get("normalizer") or kind.get("type") != "ByteLevel" or kind.get("add_prefix_space")
                or any((model.get(k) or v) != v for k, v in PLAIN.items())
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in special)):
            raise ValueError(f"{file} is no plain byte-level vocabulary")
        vocabulary = model["vocab"]
        characters = byte_characters()
        self.special = {t["content"]: t["id"] for t in special}
        self.size = 1 + max(*vocabulary.values(), *self.special.values())
        self.width = 2 if self.size <= 1 << 16 else 4
        self._symbols = np.array([vocabulary[c] for c in characters], dtype=np.int64)

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], dtype=np.int64)
        # A pair that is listed twice has its last rank.
        order = np.lexsort((-np.arange(len(keys)), keys))
        order = order[np.diff(keys[order], prepend=-1) != 0]
        self._keys = keys[order]
        self._ranks = order.astype(np.int32)
        self._merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)

        values = {c: b for b, c in enumerate(characters)}
        self.token_bytes = [b""] * self.size
        for token, number in vocabulary.items():
            self.token_bytes[number] = bytes(values[c] for c in token)
        for token, number in self.special.items():
            self.token_bytes[number] = token.encode()
        self._parting = re.compile("(" + "|".join(
            re.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") if special else None
        self._codes: dict[str, bytes] = {}
        self._characters = 0

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; ``NO_MERGE`` for pairs that never merge."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], NO_MERGE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word (not empty), packed in ``width`` bytes each."""
        symbols = self._symbols[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ranks = np.full(len(symbols), NO_MERGE, dtype=np.int32)
        inside = np.flatnonzero(word[1:] == word[:-1])
        ranks[inside] = self._pair_ranks(symbols[inside], symbols[inside + 1])
        coded: list[bytes] = [b""] * len(words)
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NO_MERGE
            if done.any():
                finished = np.repeat(done, sizes)
                data = symbols[finished].astype(f"<u{self.width}").tobytes()
                ends = np.cumsum(sizes[done]) * self.width
                for w, i, j in zip(word[starts[done]].tolist(), [0, *ends.tolist()], ends.tolist()):
                    coded[w] = data[i:j]
                rest = ~finished
                symbols, word, ranks = symbols[rest], word[rest], ranks[rest]
                lowest, sizes = lowest[~done], sizes[~done]
                if not len(symbols):
                    break
            hits = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # In a run of one repeated symbol the pairs overlap: every second one merges.
            number = np.arange(len(hits))
            first = np.diff(hits, prepend=-2) != 1
            hits = hits[(number - np.maximum.accumulate(np.where(first, number, 0))) % 2 == 0]
            symbols[hits] = self._merged[ranks[hits]]
            stays = np.ones(len(symbols), dtype=bool)
            stays[hits + 1] = False
            at = hits - np.arange(len(hits))
            symbols, word, ranks = symbols[stays], word[stays], ranks[stays]
            # Only pairs with a merged symbol have a new rank.
            changed = np.concatenate([at, at[at > 0] - 1])
            ranks[changed] = NO_MERGE
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            ranks[changed] = self._pair_ranks(symbols[changed], symbols[changed + 1])
        return coded

    def _learn(self, new: set[str]) -> None:
        """Keep the codes of new words and of the parts they consist of."""
        parts = {w: PARTS.findall(w) for w in new}
        unknown = list(set(itertools.chain.from_iterable(parts.values())).difference(self._codes))
        self._codes.update(zip(unknown, self.merge([p.encode() for p in unknown])))
        self._codes.update((w, b"".join(map(self._codes.__getitem__, p)))
                           for w, p in parts.items() if len(p) > 1)
        self._characters += sum(map(len, unknown)) + sum(map(len, new))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed in ``width`` bytes each."""
        if len(self._codes) > CACHED_WORDS or self._characters > CACHED_WORDS * CACHED_LENGTH:
            self._codes.clear()
            self._characters = 0
        split = []
        for text in texts:
            pieces = self._parting.split(text) if self._parting else [text]
            words = []
            for i, piece in enumerate(pieces):
                if i % 2:
                    words.append(piece)
                elif piece:
                    head, *rest = WORD_START.split(piece)
                    words += [head] if head else []
                    words += [" " + w for w in rest]
            split.append(words)
        for token, number in self.special.items():
            self._codes[token] = number.to_bytes(self.width, "little")
        new = set(itertools.chain.from_iterable(split)).difference(self._codes)
        if new:
            self._learn(new)
        return [b"".join(map(self._codes.__getitem__, words)) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a row of ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.cache
def vocabulary(file: str) -> BytePairs:
    """The worker's vocabulary and word codes of a tokenizer file."""
    return BytePairs(file)


def text_groups(column: Iterable) -> Iterator[list[str]]:
    """Runs of texts (null: empty) with about ``BATCH_CHARACTERS`` characters together."""
    group, characters = [], 0
    for value in column:
        text = value.as_py() or ""
        group.append(text)
        characters += len(text)
        if characters >= BATCH_CHARACTERS:
            yield group
            group, characters = [], 0
    if group:
        yield group


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The ids of every whole text: doc_id, ids (packed little-endian unsigned 32-bit numbers).

    A null text has no ids, as an empty one. Special tokens that stand in a text get
    their own id; none are added. There is one row for each row of ``docs``.
    """

    def encode(batches: Iterable) -> Iterator:
        import pyarrow as pa

        codec = vocabulary(tokenizer_file)
        for batch in batches:
            at = 0
            for group in text_groups(batch.column(1)):
                ids = [np.frombuffer(c, dtype=f"<u{codec.width}").astype("<u4").tobytes()
                       for c in codec.encode(group)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(group)), pa.array(ids, pa.binary())],
                    names=["doc_id", "ids"])
                at += len(group)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(coded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The text that each row's packed ids stand for: doc_id, ids, text (no ids: empty)."""

    def decode(batches: Iterable) -> Iterator:
        import pyarrow as pa

        codec = vocabulary(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                texts = [codec.decode(np.frombuffer(value.as_py() or b"", dtype="<u4"))
                         for value in rows.column(1)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())],
                                                 names=["doc_id", "ids", "text"])

    return coded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def corpus_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = encode_texts(read_table(spark, folder, "documents"), tokenizer)
    return decode_ids(coded, tokenizer).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
