"""Passage removal against plain Python on small invented texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import substring_dedup, suffix_arrays, suffix_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented_texts(seed: int) -> list[str | None]:
    """Made up for the test: random words, shared passages, copies, periodic and odd texts."""
    rnd = random.Random(seed)
    vocabulary = [a + b for a in ("ka", "lo", "mé", "ñu", "t") for b in ("ri", "so", "ß", "n,", "x.")]
    words = lambda n: [rnd.choice(vocabulary) for _ in range(n)]
    passages = [words(n) for n in (6, 9, 12, 40, 200)]
    texts: list[str | None] = []
    for _ in range(60):
        out = []
        for _ in range(rnd.randint(0, 5)):
            out += rnd.choice([*passages, words(rnd.randint(0, 30))])
        texts.append(rnd.choice([" ", "\n", " \t "]).join(out))
    return [*texts, None, "", "   ", "a " * 50, "a " * 50, texts[3], texts[3], " " + texts[5], "ab" * 300, "ab" * 301]


def without_repeated_words(texts: list[str | None], width: int) -> list[tuple[int, int, str]]:
    split = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + width]) for w in split for i in range(len(w) - width + 1))
    out = []
    for w in split:
        gone = {i + k for i in range(len(w) - width + 1) if seen[tuple(w[i : i + width])] > 1 for k in range(width)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("width", [8, 35])
def test_word_passages_match_brute_force(spark, width):
    texts = invented_texts(width)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, anchor string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substring_dedup.remove_repeated_passages(docs, width).collect()}
    assert [got[i] for i in range(len(texts))] == without_repeated_words(texts, width)


def without_repeated_bytes(texts: list[str | None], width: int) -> list[tuple[int, int, int, bytes]]:
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + width] for b in raw for i in range(len(b) - width + 1))
    out = []
    for b in raw:
        gone = {i + k for i in range(len(b) - width + 1) if seen[b[i : i + width]] > 1 for k in range(width)}
        out.append((len(b), len(gone), sum(i - 1 not in gone for i in gone), bytes(x for i, x in enumerate(b) if i not in gone)))
    return out


@pytest.mark.parametrize(("width", "most"), [(30, None), (100, None), (100, 500), (100, 1)])
def test_byte_strings_match_brute_force(spark, width, most, monkeypatch):
    if most:  # anchors so common that their stretches are dealt out by longer ones, at 1 down to single windows
        monkeypatch.setattr(suffix_dedup, "ANCHOR_BYTES", most)
    texts = invented_texts(width)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = suffix_dedup.remove_repeated_strings(docs, width).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}
    assert [got[i] for i in range(len(texts))] == without_repeated_bytes(texts, width)


def test_repeated_rows_and_null_ids_are_occurrences(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "v " + text), (None, None)], "doc_id long, text string")
    rows = substring_dedup.remove_repeated_passages(docs, 10).collect()
    assert sorted((r.n_words, r.n_removed, r.text) for r in rows) == [(0, 0, ""), (20, 20, ""), (20, 20, ""), (21, 20, "v")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.remove_repeated_passages(docs).collect() == []


def test_suffix_arrays_find_what_counting_finds():
    rng = np.random.default_rng(1)
    for _ in range(300):
        common = rng.integers(97, 99, 60).astype(np.uint8)
        pieces = [
            np.concatenate((rng.integers(97, 100, rng.integers(0, 9)).astype(np.uint8), common[rng.integers(0, 20) : rng.integers(20, 60)]))
            for _ in range(rng.integers(1, 6))
        ]
        data, offsets, width = np.concatenate(pieces), np.cumsum([0, *map(len, pieces)]), int(rng.integers(3, 25))
        windows = [[p[i : i + width].tobytes() if i + width <= len(p) else None for i in range(len(p))] for p in pieces]
        counts = Counter(w for own in windows for w in own if w is not None)
        expected = [counts[w] > 1 for own in windows for w in own]
        assert suffix_arrays.repeated_starts(data, offsets, np.array([0, len(data)]), width).tolist() == expected
