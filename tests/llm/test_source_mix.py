"""Targets, permutations and the mix itself."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.llm import source_mix


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Plain filling up: what is over a source's limit is shared again by weight."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, total = {}, 1.5 * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        level = (total - sum(full.values())) / sum(weight[s] for s in rest)
        over = {s: 2 * sizes[s] for s in rest if level * weight[s] > 2 * sizes[s]}
        if not over:
            return full | {s: level * weight[s] for s in rest}
        full |= over


@pytest.fixture(scope="module")
def rows():
    """Made up for the test: one source with a third of the rows, a null one, empty texts, repeated rows."""
    rnd = random.Random(2)
    names = ["big"] * 10 + ["a", "B", "é", "c", None, "tiny"] * 3
    out = [(i, " \n".join(f"w{i}_{k}" for k in range(rnd.choice([0, 1, 5, 50, 300]))) or None, rnd.choice(names), "x") for i in range(1500)]
    return [*out, out[3], out[3], (None, "no id here", "big", "x")]


def test_takes_near_targets(spark, rows, monkeypatch):
    monkeypatch.setattr(source_mix, "BUCKET_ROWS", 100)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, start string")
    got = source_mix.mix_sources(docs, shard_slots=500).collect()
    assert len(got) == len(rows)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, source_mix.mix_sources(docs.repartition(3), shard_slots=500).collect()), key=str)
    sizes, source = defaultdict(int), {}
    for doc_id, text, name, _ in rows:
        sizes[name] += len((text or "").split())
        source[doc_id] = name
    want, taken = targets(sizes), Counter()
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]] and 0 <= r.taken <= 2 * r.size
        assert r.target == pytest.approx(want[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - want[s]) <= 0.02 * want[s] + 4 * 64 for s in want)


def test_mixed_texts_hold_what_is_taken(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, start string")
    mixed = source_mix.mixed_texts(docs)
    assert mixed.columns == docs.columns
    words = Counter(w for r in mixed.collect() for w in r.text.split())
    copies = Counter(w for _, t, _, _ in rows for w in (t or "").split())
    assert all(n <= 2 * copies[w] for w, n in words.items())
    assert sum(words.values()) == source_mix.mix_sources(docs).agg(F.sum("taken")).first()[0]


def test_many_sources(spark):
    """Made up for the test: 6,000 sources of one or two short texts each, and one large one."""
    names = [f"s{i % 6000}.example" for i in range(9000)] + ["large"] * 300
    docs = spark.createDataFrame([(i, "w " * (40 + i % 90), s) for i, s in enumerate(names)], "doc_id long, text string, source string")
    got = source_mix.mix_sources(docs, shard_slots=20_000).collect()
    assert len(got) == len(names) and all(0 <= r.taken <= 2 * r.size for r in got)
    assert sum(r.taken for r in got) == pytest.approx(1.5 * sum(r.size for r in got), rel=0.05)


def test_permutation_loses_nothing(spark):
    for n in (1, 2, 3, 10, 97, 1000):
        index = source_mix._permuted(F.col("id"), F.lit(n).cast("long"), F.lit(5))
        assert sorted(r[0] for r in spark.range(n).select(index).collect()) == list(range(n))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert source_mix.mix_sources(docs).collect() == []
    assert source_mix.mixed_texts(docs).collect() == []
