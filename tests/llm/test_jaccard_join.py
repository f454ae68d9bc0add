"""Near-duplicate groups against all pairs of small invented texts."""

import random
import re
from collections import Counter

import pytest

from skyledger.llm import jaccard_join
from skyledger.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def near_copies(seed: int) -> list[str | None]:
    """Made up for the test: families of edited copies, a shared line, short and odd texts."""
    rnd = random.Random(seed)
    words = lambda n: [f"{rnd.choice('aBcdé')}{rnd.randint(0, 400)}" for _ in range(n)]
    line = words(12)
    texts: list[str | None] = []
    for size, copies in ((150, 60), (60, 30), (30, 12), (12, 12), (400, 5), (6, 10), (90, 2)):
        base = words(size)
        for _ in range(copies):
            w = list(base)
            for _ in range(rnd.randint(0, max(1, size // 40))):
                w[rnd.randrange(size)] = rnd.choice("xyz") + str(rnd.randint(0, 99))
            texts.append(" ".join(w + (line if rnd.random() < 0.3 else [])))
    texts += [" ".join(words(rnd.randint(1, 60)) + line) for _ in range(60)]
    return [*texts, None, "", " \n", None, "one", "ONE", "one two", "a b c d", "A  b\tc d", texts[0], texts[0].upper()]


def shingles(text: str | None) -> frozenset:
    w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(1, len(w)))))


def groups(texts: list[str | None]) -> list[tuple[int, int]]:
    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [(len(s), find(i)) for i, s in enumerate(sets)]


@pytest.mark.parametrize(("seed", "block"), [(1, None), (2, None), (3, 20)])
def test_groups_match_all_pairs(spark, seed, block, monkeypatch):
    if block:  # clusters so large that they are split
        monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    texts = near_copies(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_texts(docs).collect()}
    assert [got[i] for i in range(len(texts))] == groups(texts)


def test_first_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(4, text, "a"), (2, text + " end", "b"), (None, text + " last", "c"), (9, None, "d"), (None, None, "e"), (8, "other", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root string")
    kept = jaccard_join.drop_similar_texts(docs)
    assert kept.columns == docs.columns
    assert {r.root for r in kept.collect()} == {"b", "d", "e", None}


def test_copies_of_a_lone_text_are_not_compared(spark, monkeypatch):
    """Equal sets are one node: copies that resemble no other text need no tokens read again."""
    written = {}
    keep = jaccard_join.cut_lineage
    monkeypatch.setattr(jaccard_join, "cut_lineage", lambda df, name: written.setdefault(name, keep(df, name)))
    texts = [" ".join(f"{name}{i}" for i in range(400)) for name in "abc"]  # made up for the test
    docs = spark.createDataFrame([(i, texts[i % 3]) for i in range(12)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_texts(docs).collect()}
    assert got == {i: i % 3 for i in range(12)}
    assert written["open_sets"].count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.similar_texts(docs).collect() == []


def test_components(spark):
    rnd = random.Random(5)
    edges = [(i, i + 1) for i in range(40)] + [(100, rnd.randint(101, 200)) for _ in range(50)] + [(300, 300), (500, 400)]
    got = {(r.node, r.root) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(1, 41)} | {(b, 100) for a, b in edges if a == 100} | {(500, 400)}


@pytest.mark.parametrize("tokens_of_a_task", [1_000_000, 7])
def test_own_tokens(spark, tokens_of_a_task, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET_TOKENS", tokens_of_a_task)
    rng = random.Random(5)
    sets = {rng.randrange(-(2**63), 2**63): [rng.choice((1, rng.randrange(2**62), rng.randrange(90) << 55)) for _ in range(rng.randrange(6))] for _ in range(200)}
    rows = [(node, sorted(set(low)), len(set(low))) for node, low in sets.items()]
    members = spark.createDataFrame(rows + rows[:50], "node long, low array<long>, n_shingles long").repartition(3)
    found = jaccard_join.own_tokens(members)
    owners = Counter(token for _, low, _ in rows for token in low)
    expected = {node: own for node, low, _ in rows if (own := sum(owners[token] == 1 for token in low))}
    assert {r.node: r.own for r in found.collect()} == expected
    # tokens travel in lists, never as a row each
    assert "explode" not in found._jdf.queryExecution().toString()
