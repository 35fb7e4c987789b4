"""SentencePiece ids against the library's own, on texts made for the test."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kgrank.llm import pieces

ODD = [None, "", " ", "   ", "\n", "word", " word", "two  words ", "née Zażółć 漢字 😀", "▁a▁ b", "<s></s><0x0A>", "a\x00b",
       "1234567.89 ² ²³.", " " * 50_000, "ab" * 30_000, "=" * 33_333, "word " * 30_000, "漢" * 2_000]


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def coder(model):
    return pieces.Encoder(model)


def test_table_round_trip(spark, model, coder):
    rows = [(k, text, k) for k, text in enumerate(ODD + ODD[:3])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids int")
    coded = pieces.encode(docs, model)
    assert coded.columns == ["doc_id", "ids"]
    ids = {r.doc_id: r.ids for r in coded.collect()}
    library = coder.library
    assert ids == {k: library.encode(text or "", add_eos=True) for k, text, _ in rows}
    texts = {r.doc_id: r.text for r in pieces.decode(coded, model).collect()}
    assert texts == {k: library.decode(ids[k]) for k in ids}
    assert texts[8] == ODD[8]


def test_empty_table(spark, model):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert pieces.decode(pieces.encode(docs, model), model).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from("aeinrst  ▁.,=-\n\t0"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text_gets_the_librarys_ids(coder, text):
    assert coder.encode(text) == coder.library.encode(text)


def test_forgetting_words_and_pairs_changes_nothing(model, monkeypatch):
    monkeypatch.setattr(pieces, "KNOWN_WORDS", 3)
    monkeypatch.setattr(pieces, "KNOWN_PAIRS", 3)
    coder, rng = pieces.Encoder(model), random.Random(4)
    for _ in range(50):
        text = " ".join("".join(rng.choices("thesandrio", k=rng.randrange(1, 12))) for _ in range(30))
        assert coder.encode(text) == coder.library.encode(text)
