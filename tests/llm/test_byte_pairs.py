"""Byte-pair ids equal those of a plain library call; decoding is exact."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plugcast.llm import byte_pairs, token_files

#: Made-up texts with marks, runs, white space of all kinds, special tokens and other scripts.
ODD = ["", " ", "\n\n  a", "a  b   c ", "don't we'll I'M 's", "aaaaaaaaaaaaa aaaa", "<|endoftext|>",
       "hi <|endoftext|> x  <|endoftext|>", "  <|endoftext|>  ", "tab\tand space　end", "\x1c \x1d",
       "日本語のテキスト 123４５", "👩‍👩‍👧 é ﷐�", "x" * 20_000, "ab" * 5_000 + " " + "word " * 3_000,
       "Straße été niño.\r\nÇa 12,345.67!?", "\u0000\u0001"]


@pytest.fixture(scope="module")
def files():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return path, Tokenizer.from_file(path), byte_pairs.vocabulary(path)


def numbers(codec, text):
    return np.frombuffer(codec.encode([text])[0], dtype=f"<u{codec.width}").tolist()


@pytest.mark.parametrize("text", ODD)
def test_ids_of_odd_texts(files, text):
    _, library, codec = files
    ids = numbers(codec, text)
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert ids == np.frombuffer(token_files.LibraryWords(files[0]).text(text), "<u2").tolist()
    assert codec.decode(np.array(ids, dtype=int)) == library.decode(ids, skip_special_tokens=False) == text


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(
    st.characters(codec="utf-8", max_codepoint=0x2FFF), st.sampled_from(" \n'aeinst")), max_size=60), max_size=5))
def test_ids_of_random_texts(files, texts):
    path, library, codec = files
    words = token_files._codes(path)
    assert [np.frombuffer(words.text(t), "<u2").tolist() for t in texts] == [
        library.encode(t, add_special_tokens=False).ids for t in texts]
    found = [np.frombuffer(c, dtype=f"<u{codec.width}").tolist() for c in codec.encode(texts)]
    assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_ids_that_are_no_text(files):
    _, library, codec = files
    odd = [codec._symbols[b] for b in (0xE2, 0x82, 0x41, 0xFF, 0xF0, 0x9F)]
    assert codec.decode(np.array(odd)) == library.decode([int(i) for i in odd], skip_special_tokens=False)


def test_tables(spark, files):
    """Nulls, repeated rows and clashing columns; an empty table gives no rows."""
    path, library, _ = files
    rows = [(i, t, -1, b"") for i, t in enumerate(ODD)] + [(3, None, 0, None), (None, "a b", 0, None), (1, " ", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int, decoded binary")
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, path), path).collect()
    key = lambda r: (str(r[0]), r[1])
    expected = [(i, t or "", np.array(library.encode(t or "").ids, "<u4").tobytes()) for i, t, *_ in rows]
    assert sorted(((r.doc_id, r.text, bytes(r.ids)) for r in found), key=key) == sorted(expected, key=key)
    assert byte_pairs.encode_texts(docs.where("false"), path).count() == 0


def test_digests_of_documents(spark, data_root, files):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = byte_pairs.corpus_byte_pairs(spark, folder).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = files[1].encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
