"""Piece ids against the SentencePiece library, and exact round trips."""

import os
import random
import time

import pytest
import sentencepiece

from skyledger.llm import piece_tokens
from skyledger.llm.queries import tokenizer_file

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def texts(tables: str) -> list[str | None]:
    """Documents of the tables, and odd texts made up for the test."""
    import pyarrow.parquet as pq

    given = pq.read_table(f"{tables}/documents.parquet", columns=["text"])["text"].to_pylist()[:200]
    rnd = random.Random(1)
    mixed = ["".join(rnd.choice(" \n\tabcXYZéß日本🙂,.!-='0123") for _ in range(rnd.randint(1, 80))) for _ in range(200)]
    odd = [" ", "   ", " two  spaces ", "\n\n", "aaaaaaaaaaa", "hahahahaha " * 20, "x" * 3000, "internationalization's", "\x00\x7f", "def f(x):\n    return x"]
    return [*given, *mixed, *odd, "", None]


def test_ids_are_those_of_the_library_and_decode(spark, sf0001):
    given = texts(sf0001)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(given)], "doc_id long, text string, tokens string").repartition(3)
    encoded = piece_tokens.encode_texts(docs, tokenizer_file(), ["doc_id"]).select("row.doc_id", "tokens")
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file())
    got = {r.doc_id: r.tokens for r in encoded.collect()}
    assert [got[i] for i in range(len(given))] == [library.encode(t or "") for t in given]
    back = {r.doc_id: r.text for r in piece_tokens.decode_tokens(encoded, tokenizer_file(), ["doc_id"]).select("row.doc_id", "text").collect()}
    assert [back[i] for i in range(len(given))] == [t or "" for t in given]


def test_long_text_without_spaces():
    """Made up for the test: 400,000 characters in a few unspaced runs, with the ids of the library."""
    rnd = random.Random(2)
    run = lambda n: "".join(chr(rnd.randint(0x4E00, 0x9000)) if rnd.random() < 0.9 else rnd.choice("的是一，。了abcé12🙂") for _ in range(n))
    given = [run(n) for n in (30, 31, 99_999, 200_000, 100_000)]
    encoder = piece_tokens.load_vocabulary(tokenizer_file()).encoder()
    began = time.process_time()
    ids, ends = encoder.encode(given)
    assert time.process_time() - began < 10
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file())
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [library.encode(t) for t in given]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert piece_tokens.encode_texts(docs, tokenizer_file(), ["doc_id"]).collect() == []


def test_common_words_are_remembered_and_rare_ones_dropped(monkeypatch):
    monkeypatch.setattr(piece_tokens, "MOST_WORDS", 50)
    encoder = piece_tokens.load_vocabulary(tokenizer_file()).encoder()
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file())
    for k in range(20):
        given = [f"the common words {k * 100 + i}x" for i in range(30)]  # made up for the test
        ids, ends = encoder.encode(given)
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [library.encode(t) for t in given]
        assert k == 0 or encoder.again[encoder.index["▁common"]]
        assert len(encoder.index) <= 50 + 33


def test_kept_ids_travel_once(spark):
    rows = spark.createDataFrame([(1, [5, 6]), (2, None), (3, [])], "doc_id long, tokens array<int>")
    kept = piece_tokens.decode_tokens(rows, tokenizer_file(), ["doc_id", "tokens"])
    assert kept._jdf.queryExecution().analyzed().children().head().output().length() == 1
    apart = piece_tokens.decode_tokens(rows, tokenizer_file(), ["doc_id"])
    texts = {r.doc_id: r.text for r in apart.select("row.doc_id", "text").collect()}
    assert {r.row.doc_id: (r.row.tokens, r.text) for r in kept.collect()} == {1: ([5, 6], texts[1]), 2: (None, ""), 3: ([], "")}
