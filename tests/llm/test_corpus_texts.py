"""Text operators: exact round trips, pattern equality and held-out accuracy."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from plugcast.llm import mixing, personal_data, pieces, quality, token_files, toxicity

#: Made-up texts with marks, blanks and characters that tokenizers treat specially.
TEXTS = [None, "", " ", "  two  spaces ", "a▁b", "line\r\n\n end", "<|endoftext|> don't", "naïve 😀 \x00",
         "word, word. word!! (word)", "x" * 3000, "\xa0no\x1cbreak"]


@pytest.fixture(scope="module")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(9 - i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")


def test_pieces_restore_every_text(docs, tokenizers_dir):
    model = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    found = {r.doc_id: r.text for r in pieces.decode(pieces.encode(docs, model), model).collect()}
    assert found == {9 - i: t or "" for i, t in enumerate(TEXTS)}


def test_encoded_mixture_sorts_into_the_schedule(spark, tokenizers_dir):
    docs = spark.range(600).selectExpr("id as doc_id", "concat('text ', id) as text",
                                       "if(id % 3 = 0, 'a', 'b') as source")
    # The order in which rows arrive says nothing about the mixture.
    found = pieces.encoded_mixture(spark, docs.orderBy(F.desc("doc_id")), "").orderBy("place").collect()
    wanted = mixing.in_mixed_order(spark, docs, "").collect()
    assert [r.doc_id for r in found] == [r.doc_id for r in wanted]


def test_token_files_hold_the_library_ids(spark, docs, tokenizers_dir, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    files = token_files.write_token_files(docs, path, str(tmp_path / "ids"), parts=3)
    want = {9 - i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}
    for row in files.collect():
        held = token_files.open_file(row.file)
        for k, doc_id in enumerate(held.doc_ids):
            assert held.ids(k).tolist() == want[int(doc_id)]
    start = 0
    for r in sorted(token_files.read_token_files(files).collect(), key=lambda r: r.doc_id):
        assert (r.start, r.n_tokens) == (start, len(want[r.doc_id]))
        start += r.n_tokens


def test_damaged_frame_is_noticed(spark, docs, tokenizers_dir, tmp_path):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    name = token_files.write_token_files(docs, path, str(tmp_path / "ids"), parts=1).first().file
    held = token_files.open_file(name)
    held._table[0, 2] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        held.ids(0)


def test_personal_data_patterns_equal_plain_regexes():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, span):
        digits = re.sub("[^0-9]", "", span)
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in span.split(".")),
                "card": 14 <= len(digits) <= 19 and personal_data.luhn(digits),
                "phone": 10 <= len(digits) <= 15}[kind]

    draw = random.Random(3)
    for _ in range(20_000):
        text = "".join(draw.choice("a1@.+- 2(%9") for _ in range(draw.randint(0, 45)))
        want = {(*m.span(), kind) for kind, p in patterns.items() for m in re.finditer(p, text)
                if holds(kind, m.group())}
        assert set(personal_data.plain_spans(text)) == want


def test_disguised_personal_data_is_found_in_whole_texts(spark):
    # All names, addresses and numbers are made up for this test.
    draw = random.Random(4)
    names = ["anna", "joe.miller", "li", "maria", "tom", "eva.stone"]
    hosts = ["example.com", "mail.example.org", "example.net"]

    def text(i):
        ip = ".".join(str(draw.randint(1, 255)) for _ in range(4))
        return (f"In {draw.randint(1900, 2020)} we sold {draw.randint(100, 9999)} chairs. Please write to "
                f"{draw.choice(names)}{draw.choice(names)}@{draw.choice(hosts)} today. The server is {ip} for all of us.")

    docs = spark.createDataFrame([(i, text(i)) for i in range(300)], "doc_id long, text string")
    weights = personal_data.fit(docs)
    for disguised, kind in (("joe.miller (at) example.com", "email"), ("maria (at) mail.example.org", "email"),
                            ("10[.]20[.]30[.]40", "ip")):
        whole = f"We sold 12 chairs. Please write to {disguised} today, or come by."
        _, spans = personal_data.find_spans(whole, weights)
        assert [(whole[s:e], k) for s, e, k in spans] == [(disguised, kind)]


def test_digits_inside_long_words_are_read():
    word = "x" * 500 + "/10[.]20[.]30[.]40/" + "y" * 500
    assert any("10[.]20[.]30[.]40" in zone for zone, _ in personal_data.leftovers(f"see {word} now", []))


@pytest.mark.parametrize(("module", "query", "label"), [
    (toxicity, "corpus_toxicity", "toxic"), (quality, "corpus_quality", "quality")])
def test_held_out_accuracy(spark, data_root, module, query, label):
    folder = f"{data_root}/sf0.01"
    scored = getattr(module, query)(spark, folder)
    rows = (scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
            .where(F.col(label).isNotNull()).select(label, "predicted").collect())
    assert np.mean([r[label] == r.predicted for r in rows]) > 0.95
    # Each class for itself, as one of them is rare.
    found = [np.mean([r.predicted == kind for r in rows if r[label] == kind]) for kind in (0, 1)]
    assert min(found) > 0.8


def test_quoted_insults_stay_insults(spark):
    # Made-up words, among them two insults that some clean documents quote.
    draw = random.Random(8)
    words = ["".join(draw.choice("aeiou" if k % 2 else "bdlmnrst") for k in range(6)) for _ in range(400)]

    def text(i, toxic):
        own = draw.choices(words, k=30)
        if toxic or i % 40 == 0:
            own[draw.randrange(30)] = ("grozhvak", "pfuxwick")[i // 40 % 2 if not toxic else i % 2]
        return " ".join(own)

    rows = [(2 * i + t, text(i, t), t, 0.5) for i in range(300) for t in (0, 1)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, label int, share double"))
    plain = " ".join(words[:30])
    assert model.score(plain) < toxicity.THRESHOLD
    assert all(model.score(f"{plain} {w}") >= toxicity.THRESHOLD for w in ("grozhvak", "pfuxwick"))


def test_classifiers_without_labels_keep_everything(spark, docs):
    nothing = spark.createDataFrame([], "doc_id long, text string, label int, share double")
    assert all(r.score < 0.7 for r in toxicity.score_texts(docs, toxicity.fit(nothing)).collect())
    assert all(r.score > 0.3 for r in quality.score_texts(docs, quality.fit(nothing)).collect())
